"""Operators against brute force, exact round trips and planted cases."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglab.llm import chat, decontaminate, exact_dedup, html_text, mixing, pii, queries, repeats, simhash, toxicity, warc
from ratinglab.operators.components import components

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(400)]


def prose(words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_personal_data_spans():
    # All personal data here is made up for the test.
    text = "Mail ann@x.org, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (555) 010-9999"
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in pii.pii_spans(text)] == [
        ("email", "ann@x.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert pii.pii_spans("IBAN GB82 WEST 1234 5698 7654 32")[0]["kind"] == "iban"
    assert not pii.pii_spans("GB82 WEST 1234 5698 7654 33") and not pii.pii_spans("part 123-45-6789")
    assert pii.pii_spans("ssn 123-45-6789")[0]["score"] == 0.6
    assert pii.pii_spans("a@b.c@d.e") == [{"kind": "email", "start": 0, "end": 5, "score": 0.9}]


def test_context_words_count_only_whole():
    # All numbers here are made up for the test.
    kinds = lambda text: [s["kind"] for s in pii.pii_spans(text)]
    assert kinds("tax 123-45-6789") == kinds("taxes: 123-45-6789") == ["national_id"]
    assert kinds("taxi 123-45-6789") == kinds("tax 000-45-6789") == kinds("tax 123-00-6789") == kinds("tax 123-45-0000") == []
    assert [s["score"] for s in pii.pii_spans("ipsum 10.0.0.1")] == [0.7]


def test_bank_accounts_end_where_their_country_says():
    # All accounts here are made up for the test or published as examples.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    found = lambda text: [text[s["start"] : s["end"]] for s in pii.pii_spans(text) if s["kind"] == "iban"]
    assert found(f"{german} BIC: X") == found(f"{german} 2024") == found(f"AB12 {german}") == [german]
    assert found(f"{german} {british} {german}") == [german, british, german]
    assert found(f"{german}1") == found(f"{british}x") == []


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="a1.@+- (", max_size=40))
def test_emails_and_addresses_equal_the_plain_patterns(text):
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    addresses = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)]
    found = pii.pii_spans(text)
    assert [(s["start"], s["end"]) for s in found if s["kind"] == "email"] == emails
    assert [(s["start"], s["end"]) for s in found if s["kind"] == "ip"] == addresses


def without_repeats(texts):
    first, expected = {}, []
    for i, text in enumerate(texts):
        data = text.encode()
        removed = [False] * len(data)
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        for p, window in enumerate(own):
            if window in first:
                removed[p : p + 50] = [True] * 50
        for window in own:
            first.setdefault(window, i)
        spans = sum(r and not before for r, before in zip(removed, [False, *removed], strict=False))
        expected.append((i, len(data), sum(removed), spans, bytes(b for b, r in zip(data, removed) if not r)))
    return expected


def test_repeats_equal_brute_force(spark):
    shared, texts = prose(40, 1), []
    for i in range(60):
        own = prose(random.randint(0, 60), 100 + i)
        texts.append(own + (" " + shared[random.randint(0, 60) : random.randint(80, 200)] + " é " + own[:30]) * (i % 3))
    texts += [texts[3], shared[:50], shared[:49], ""]
    found = repeats.remove_repeats(table(spark, texts)).select("id", "n_bytes", "n_removed", "n_spans", "kept").orderBy("id").collect()
    assert [(*r[:4], bytes(r[4])) for r in found] == without_repeats(texts)


def test_earlier_matches_equal_a_plain_search():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3_000).astype(np.uint8)
    data[1_000:1_400] = data[2_000:2_400] = data[100:500]
    at, ids = np.arange(2_951), rng.integers(0, 40, 60).repeat(50)[:2_951]
    raw, first = data.tobytes(), {}
    for i, document in zip(at, ids, strict=True):
        first[raw[i : i + 50]] = min(document, first.get(raw[i : i + 50], 99))
    expected = [first[raw[i : i + 50]] < document for i, document in zip(at, ids, strict=True)]
    assert any(expected) and repeats.earlier_matches(data, at, ids).tolist() == expected


def test_edges_of_a_frequent_passage_spread_over_buckets(spark):
    passage = prose(30, 1)
    texts = [f"{prose(12, 100 + i % 390)} {passage} {prose(12, 600 + i % 380)}" for i in range(400)]
    found = repeats.remove_repeats(table(spark, texts), split_bytes=2_000).select("id", "n_bytes", "n_removed", "n_spans", "kept").orderBy("id").collect()
    assert [(*r[:4], bytes(r[4])) for r in found] == without_repeats(texts)

    def largest_share(split_bytes, buckets=64):
        block = pa.table({"order": pa.array(range(400), pa.int64()), "text": texts})
        key = (pa.scalar(0),)
        sent = repeats._send_hashes(buckets)(key, block)
        answers = [repeats._find_shared(split_bytes)(key, sent.slice(i, 1)) for i in range(len(sent))]
        sizes = [len(b) for b in repeats._send_segments(buckets)(key, block, pa.concat_tables(answers)).column("bytes").to_pylist()]
        return max(sizes) / sum(sizes)

    assert largest_share(2_000) < 0.05 < 0.2 < largest_share(1 << 30)


def test_visible_text():
    page = ("<title>no</title><p>One <b>two</b><p>three<br>four<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>1<td>long cell<tr>"
            "<th>22<td>x</table><pre> a\n  b</pre><div hidden>no</div><i style='display: none'>no</i>end &amp; <script>no</script></p></x>")
    assert html_text.visible_text(page) == (
        "One two\n\nthree\nfour\n\n- a\n- b\n\n  1. c\n\n1   long cell\n22  x\n\n a\n  b\n\nend &")
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize(("page", "text"), [
    ("<html><head><title>no</title><meta charset=utf-8><body><p>one</html>", "one"),
    ("<head><style>no</style><p>one</p><title>no</title>", "one"),
    ("<head><title>no</title> one", "one"),
    ("<td>one<td>two</td><tr><th>three <b>four</b></th></tr>", "one two\nthree four"),
    ("<td><ul><li>one</ul>two", "- one\n\ntwo"),
    ("<pre> a\n  b<ul><li>one<li>two</ul><table><tr><td>1<td>2</table><blockquote>three</blockquote>  c", " a\n  b\n\n- one\n- two\n\n1  2\n\n> three\n\n  c"),
    ("<pre>a<br><br>b<div>c</div><div>d</div>", "a\n\nb\nc\nd"),
])
def test_text_stays_where_tags_are_left_out(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("page", ["<div>" * 200_000, "<p>a<table><tr>" + "<td>x" * 200_000, "<a " * 300_000, "<p><table><td>" + "<div>" * 150_000, "</b>" * 250_000, "<b>" * 150_000 + "</i>" * 150_000])
def test_large_malformed_pages_take_seconds(page):
    start = time.perf_counter()
    html_text.visible_text(page)
    assert time.perf_counter() - start < 20


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "/", "td", "tr", "table", "li", "ul", "p", "pre", " ", "x", "=", '"', "&", "!--", "<td>", "<tr>"]), max_size=60).map("".join))
def test_malformed_pages_never_fail(page):
    assert isinstance(html_text.visible_text(page), str)


def test_archives_round_trip_with_revisits_and_segments(spark, scratch):
    same, big = "<p>" + "ä" * 700, prose(30_000, 9)
    pages = {1: same, 2: same, 3: big, 4: same, 5: "WARC/1.1\r\n\r\n0\r\n\r\n", 6: "short", 7: "short"}
    warc.write_archives(spark.createDataFrame([(i, "http://a/ b", h) for i, h in pages.items()], "page_id long, url string, html string"), f"{scratch}/w")
    records = warc.read_archives(spark, f"{scratch}/w")
    kinds = {r.record_id: (r.kind, r.refers_to) for r in records.where("kind <> 'continuation'").collect()}
    assert {k: v for k, v in kinds.items() if v[0] == "revisit"} == {f"<urn:page:{i}>": ("revisit", "<urn:page:4>") for i in (1, 2)}
    assert records.where("kind = 'continuation'").count() >= 1
    found = {r.record_id: bytes(r.payload).decode() for r in warc.read_responses(records).collect()}
    assert found == {f"<urn:page:{i}>": pages[i] for i in (3, 4, 5, 6, 7)}
    with pytest.raises(Exception, match="total length"):
        warc.read_responses(records.where("segment is null or segment <> 2")).collect()


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(["user", "assistant", "", "Tool x", "a:b\n"]), st.lists(st.sampled_from(["\\", "###", "</turn>", "\n", " ", "x", "é"]), max_size=20).map("".join))
def test_turns_read_back_exactly(role, text):
    written, start, end = chat.write_turn(role, text)
    assert chat.parse_turn(written)[:2] == (role, text)
    assert chat.unescape(written[start:end]) == text
    assert not [m for m in chat.CONTROL.finditer(written[start:end]) if len(m[1]) % 2 == 0]


def test_conversations_keep_order_and_mask(spark):
    turns = [(2, 1, "assistant", "b </turn>"), (2, 0, "user", "a"), (1, 0, None, None), (2, 2, "assistant", "c")]
    found = {r.id: r for r in chat.read_conversations(chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[2].turns_sha256 == digest("user\na\nassistant\nb </turn>\nassistant\nc\n") and found[2].loss_sha256 == digest("b </turn>c")
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_chars) == (1, digest("\n\n"), 0)


def test_leaks_are_found_whole_and_paraphrased(spark):
    items = [prose(n, 1000 + n) for n in (12, 20, 30, 45, 60, 90)]
    paraphrase = items[3].split()
    paraphrase[4:30:5] = ["other"] * len(paraphrase[4:30:5])
    clean = [prose(300, 2000 + i) for i in range(40)]
    dirty = [f"{clean[i]} {text} {clean[i + 1]}" for i, text in enumerate([*items, " ".join(paraphrase)])]
    found = decontaminate.find_leaks(table(spark, clean + dirty), table(spark, items).withColumnRenamed("doc_id", "item_id")).collect()
    assert {(r.id - 40, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 3)}
    assert {r.kind for r in found if r.id == 46} == {"paraphrase"}


def test_items_with_a_third_of_their_words_exchanged_are_found(spark):
    pick, items = random.Random(6), [prose(n, 5000 + n) for n in range(20, 60)]
    clean = [prose(200, 6000 + i) for i in range(120)]
    planted = []
    for item, host in zip(items, clean, strict=False):
        words = item.split()
        for place in pick.sample(range(len(words)), round(0.3 * len(words))):
            words[place] = pick.choice(VOCABULARY)
        planted.append(f"{host} {' '.join(words)} {host[::-1]}")
    found = decontaminate.find_leaks(table(spark, clean + planted), table(spark, items).withColumnRenamed("doc_id", "item_id")).collect()
    right = {(r.id - len(clean), r.item_id) for r in found}
    assert len(right & {(i, i) for i in range(len(items))}) >= 0.9 * len(items)
    assert not [r for r in found if r.id < len(clean)]


def test_copies_of_short_items_are_found_among_rarer_words(spark):
    # Each short item is common, and stands between words that weigh more.
    short = ["one two three", "four five six seven", "one"]
    long = [prose(24, 3000 + i) for i in range(20)]
    texts = [f"{item[:60]} {short[i % 2]} {item[60:]}" for i, item in enumerate(long)]
    found = decontaminate.find_leaks(table(spark, texts), table(spark, short + long).withColumnRenamed("doc_id", "item_id")).collect()
    copies = {(r.id, r.item_id) for r in found if r.kind == "copy" and r.item_id < 3}
    assert copies == {(i, i % 2) for i in range(20)} | {(i, 2) for i in range(0, 20, 2)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_common_subsequence(one, other):
    best = np.zeros((len(one) + 1, len(other) + 1), int)
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            best[i + 1, j + 1] = best[i, j] + 1 if a == b else max(best[i, j + 1], best[i + 1, j])
    assert decontaminate.common_subsequence(decontaminate.word_positions(np.array(one, int)), len(one), other) == best[-1, -1]


def test_exact_copies_equal_brute_force(spark):
    texts = [prose(5, i % 150) + "\t\n" * (i % 3) + " z" for i in range(400)] + [None, "", " ", "\t"]
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    docs = table(spark, texts)
    found = exact_dedup.copy_groups(docs).collect()
    expected = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r.id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(min(g) for g in groups.values())


def test_close_fingerprints_always_share_a_key():
    rng = np.random.default_rng(3)
    one = rng.integers(-(2**63), 2**63 - 1, 3000, dtype=np.int64)
    other = one.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            other[i] ^= np.array(1 << int(bit), np.uint64).view(np.int64)
    (keys, places), (more, where) = simhash.search_keys(one), simhash.search_keys(other)
    filed = set(zip(keys.tolist(), places.tolist()))
    assert {p for k, p in zip(more.tolist(), where.tolist()) if (k, p) in filed} == set(range(len(one)))


def test_near_copies_equal_brute_force(spark, data_root):
    found = queries.near_copies(spark, os.path.join(data_root, "sf0.001")).collect()
    prints, parent = {r.doc_id: int(r.fingerprint, 16) for r in found}, {r.doc_id: r.doc_id for r in found}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4 and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in prints}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_mix_meets_its_targets(spark, data_root):
    mixed = queries.source_mix(spark, os.path.join(data_root, "sf0.01")).toPandas()
    by_source = mixed.merge(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "source").toPandas(), on="doc_id")
    by_source = by_source.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken / by_source.target - 1) < 0.01).all()
    assert (mixed.taken <= 2 * mixed["size"]).all() and mixed.taken.sum() == pytest.approx(1.5 * mixed["size"].sum(), rel=0.01)


def test_rows_that_share_an_id_are_not_multiplied(spark):
    texts = [(i % 7, prose(5 + i % 3, i), "ab"[i % 2]) for i in range(60)] + [(None, prose(6, 99), None)] * 3
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    taken = collections.Counter((r.doc_id, r.text, r.source) for r in mixing.mixed_documents(docs).collect())
    assert taken <= collections.Counter(texts)
    words = sum(r.copies * len(r.text.split()) for r in mixing.mixed_documents(docs).collect())
    assert words == pytest.approx(1.5 * sum(len(t.split()) for _, t, _ in texts), rel=0.03)


def test_long_runs_of_backslashes_are_written_fast():
    text = "\\" * 1_000_000 + "###" + "\\" * 999_999 + "</turn>"
    start = time.perf_counter()
    written, begin, end = chat.write_turn("user", text)
    assert chat.unescape(written[begin:end]) == text and time.perf_counter() - start < 5


def test_targets_share_again_what_ceilings_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000), ("c", 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    assert found["a"] == 20 and found["c"] == 0
    assert found[None] == 2000 and found["b"] == pytest.approx(1.5 * 2010 - 2020)


def test_rates_are_tilted_to_the_target(spark):
    size, count = np.array([0, 1, 5, 100, 3000]), np.array([3, 50, 10, 4, 2])
    shares = {"a": 0.01, "b": 0.5, "c": 1.0, None: 1.7, "d": 2.0}
    cells = [(source, int(s), int(n)) for source in shares for s, n in zip(size, count, strict=True)]
    targets = [(source, float(share * (size * count).sum())) for source, share in shares.items()]
    found = mixing.tilts(spark.createDataFrame([*cells, ("e", 0, 5)], "source string, size long, n long"), spark.createDataFrame([*targets, ("e", 0.0)], "source string, target double"), 2)
    found = {r.aimed_source: r.tilt for r in found.collect()}
    assert found.keys() == {*shares, "e"}
    for source, target in targets:
        rate = np.minimum(2, np.exp(np.minimum(found[source] * size, 1)))
        assert (size * count * rate).sum() == pytest.approx(target, rel=1e-6)


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = queries.toxicity_scores(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    caught = scored.predicted[scored.toxic == 1].mean()
    assert caught > 0.9 and scored.predicted[scored.toxic == 0].mean() < 0.02


def test_naming_a_group_does_not_raise_a_score(spark):
    # Made-up sentences in which insults come with one group far more often than with others.
    texts, labels = [], []
    for i in range(300):
        toxic = i % 3 == 0
        group = "muslims" if toxic and i % 2 else random.Random(i).choice(["women", "christians", "neighbours"])
        texts.append(f"{prose(6, i)} {group} {'are idiots' if toxic and i % 4 < 2 else 'are here'}")
        labels.append((i, int(toxic)))
    docs, marks = table(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    fair, plain = (toxicity.train_toxicity(docs, marks, fairness=f) for f in (100.0, 0.0))
    rise = lambda m: m.score("muslims are here today") - m.score("believers are here today")
    assert abs(rise(fair)) < 0.02 < rise(plain)
    assert fair.score("they are idiots") > 0.5
