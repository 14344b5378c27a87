"""Token counts, word use by source and whitened vectors against plain versions."""

import collections
import functools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratinglab.llm import divergence, queries, token_counts, whitening
from ratinglab.llm.rows import in_slices, words_in

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
CLASHING = "doc_id long, text string, lang string, source string, id long, item string, term string, `row` int"


@functools.cache
def byte_level_counter():
    with open(BYTE_LEVEL, "rb") as file:
        return token_counts.load_counter("t.json", file.read())


@settings(max_examples=300, deadline=None)
@example(["<|endoftext|>", " ", "<|endoftext|>"])
@given(st.lists(st.sampled_from(["a", " ", "\n", "'s", "'", "<|endoftext|>", "<|endof", "\t", "。", "字", "7", " ", " ", "\x1c", "é", "_"]), max_size=40))
def test_pieces_have_as_many_tokens_as_the_text(parts):
    text = "".join(parts)
    count, cuttable = byte_level_counter()
    cut = list(token_counts.pieces(text, 3))
    assert cuttable and "".join(cut) == text
    assert sum(count(cut)) == count([text])[0]


@pytest.mark.parametrize("limit", [0, 1000])
def test_repeated_words_are_tokenized_once(limit):
    asked, count = [], byte_level_counter()[0]
    known = token_counts.word_by_word(lambda texts: asked.extend(texts) or count(texts), limit)
    texts = ["one two  two", "", "It's <|endoftext|> two\t\n two two two\n\n", "two!\x1c! two \n"]
    assert [known(texts), known(texts[::-1])] == [count(texts), count(texts[::-1])]
    assert asked.count(" two") == (1 if limit else 2)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    path = os.path.join(TOKENIZERS, name)
    texts = [None, "", "one two", "one two", "It's  <|endoftext|> in the text\n\n", "long words " * 20_000, "漢字、漢字。" * 9_000, "x" * 5_000]
    docs = spark.createDataFrame([(i, t, None, None, 5, "i", "t", 6) for i, t in enumerate(texts)], CLASHING)
    found = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = lambda text: len(model.encode(text))
    else:
        tokenizer = Tokenizer.from_file(path)
        plain = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert found == {i: (len((t or "").encode()), plain(t or "")) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []


def test_token_counts_of_the_documents(spark, small_tables):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    found = queries.text_token_counts(spark, small_tables).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in found)


def plain_divergence(rows, min_documents=30, smoothing=5, scale=10**9, top=50):
    """``(lang, source, part, item, value, rank)`` by whole-number arithmetic in memory."""
    documents, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = set()
    for lang, held in documents.items():
        kept = [t for t, n in held.items() if n >= min_documents]
        sources = sorted(s for la, s in counts if la == lang)
        whole = sum((counts[lang, s] for s in sources), collections.Counter())

        def shares(found, kept=kept):
            total = sum(found[t] for t in kept)
            return {t: 1 + scale * (found[t] + smoothing) // (total + smoothing * len(kept)) for t in kept}

        share, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, share[s][t] - q[t]) for t in kept if counts[lang, s][t] and share[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:limit]
                result |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_word_use_of_the_documents(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    found = [tuple(r) for r in queries.source_word_use(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows)


def test_long_terms_and_odd_rows_in_word_use(spark):
    # Terms of all lengths around the prefix levels, many of which share their beginnings.
    pick, words = random.Random(4), [("ab" * 40)[:n] + tail for n in (1, 7, 8, 9, 15, 16, 17, 31, 32, 33, 70) for tail in ("", "x", "ß", "Z")]
    rows = [(pick.choice(["en", "", None]), pick.choice(["a", "b", None, "c"]), " ".join(pick.choices(words, k=12))) for _ in range(150)]
    rows += [("en", "d", None), ("en", "e", "?"), ("xx", "a", ""), ("xx", "b", "rare"), ("yy", "a", "one")] + [("en", "a", "y" * 300_000)] * 6
    docs = spark.createDataFrame([(i, t, la, s, 1, "i", "t", 2) for i, (la, s, t) in enumerate(rows)], CLASHING)
    found = [tuple(r) for r in divergence.source_divergence(docs, min_documents=6, top_terms=7).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, min_documents=6, top=7)
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_many_terms_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 8)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 5)
    rows = [("en", f"s{i % 5}", " ".join(f"{chr(97 + j % 26)}{chr(97 + (i * j) % 26)}" for j in range(60))) for i in range(60)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert {tuple(r) for r in divergence.source_divergence(docs, min_documents=3).collect()} == plain_divergence(rows, min_documents=3)


def test_words_of_many_texts_at_once():
    texts = pa.array(["skipped", "Ab,ab  Ça-va", None, "", "?!", "x" * 40 + " y"]).slice(1)
    row, words = words_in(texts, divergence.TERM_BYTES)
    assert row.tolist() == [0, 0, 0, 0, 4, 4]
    assert words.to_pylist() == [b"ab", b"ab", "Ça".encode(), b"va", b"x" * 40, b"y"]
    batch = pa.record_batch({"words": texts.cast(pa.binary())})
    assert [part.num_rows for part in in_slices(iter([batch]), "words", 20)] == [4, 1]


def plain_whitening(vectors, components=4):
    """Eigenvectors of the distinct fixed-point vectors' covariance, and exact deviations, in memory."""
    points = {i: tuple(int(np.floor(256 * float(c))) for c in v) for i, v in vectors.items()}
    distinct = np.array(sorted(set(points.values())), dtype=float)
    n, sums = len(distinct), [sum(c) for c in zip(*set(points.values()))]
    apart = distinct - distinct.mean(axis=0)
    variances, directions = np.linalg.eigh(apart.T @ apart / n)
    order = np.argsort(-variances)[:components]
    whitened = {i: (np.array(p) - distinct.mean(axis=0)) @ directions[:, order] / np.sqrt(variances[order]) for i, p in points.items()}
    deviations = {i: sum((n * a - s) ** 2 for a, s in zip(p, sums)) for i, p in points.items()}
    return n, whitened, deviations, variances[order] / variances.sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_embeddings_equal_the_eigenvectors(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    finite = {r.vec_id: r.embedding for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
    n, whitened, deviations, explained = plain_whitening(finite)
    found = queries.whitened_embeddings(spark, tables).toPandas()
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert dict(zip(found.vec_id, found.deviation)) == deviations
    for component, part in found.groupby("component"):
        mine, plain = part.whitened.to_numpy(), np.array([whitened[i][component - 1] for i in part.vec_id])
        assert np.allclose(mine * np.sign(mine @ plain), plain, atol=1e-6)
        assert np.allclose(part.explained, explained[component - 1], rtol=1e-9)


def test_whitening_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, id string, x int, component int"
    table = lambda vectors: spark.createDataFrame([(i, v, "i", 1, 2) for i, v in enumerate(vectors)], schema)
    flat = [[1.0, 2.0, 3.0], [2.0, 4.0, 3.0], [2.0, 4.0, 3.0], [5.0, 10.0, 3.0]]
    found = whitening.whiten(table([*flat, None, [None, 1.0, 1.0], [float("nan")] * 3, [float("-inf"), 0.0, 0.0]])).collect()
    assert [(r.id, r.component, r.n) for r in sorted(found)] == [(i, 1, 3) for i in range(4)]
    assert all(abs(r.explained - 1) < 1e-12 and r.identity_error < 1e-9 for r in found)
    assert whitening.whiten(table([])).collect() == whitening.whiten(table([None])).collect() == []
    assert whitening.whiten(table([[1.0, 2.0]] * 3)).collect() == []


def test_deviations_are_exact_or_missing():
    model = whitening.Whitening(3, [0, 2**31], np.empty((0, 2)), np.empty(0), np.empty(0))
    assert model.deviations(np.array([[1, 1], [2**31, 2**31]])) == [9 + (3 - 2**31) ** 2, None]
