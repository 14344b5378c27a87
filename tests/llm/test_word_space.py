"""The word space of benchmark search against a plain decomposition of all passages."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from ratinglab.llm import decontaminate


def plain_products(texts, items, idf):
    total = np.zeros((len(idf), len(idf)))
    for text in texts:
        numbers = items.numbers(text)
        for start in range(0, len(numbers), 32):
            passage = numbers[start : start + 32]
            vector = np.bincount(passage[passage >= 0], minlength=len(idf)) * idf
            if vector.any():
                vector /= np.linalg.norm(vector)
                total += np.outer(vector, vector)
    return total


def test_every_text_counts_in_the_word_space(spark, monkeypatch):
    for name, small in (("WORDS_AT_ONCE", 64), ("PAIRS_AT_ONCE", 50), ("BLOCK", 5)):
        monkeypatch.setattr(decontaminate, name, small)
    draw, words = random.Random(5), [f"w{i}" for i in range(12)]
    items = decontaminate._read_items([SimpleNamespace(id=i, text=" ".join(draw.sample(words, 6)), answer=None) for i in range(9)])
    idf = np.linspace(0.5, 2, len(items.places))
    texts = ["", "other", *(" ".join(draw.choices([*words, "other"], k=draw.choice([1, 5, 40, 150]))) for _ in range(4000))]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)
    expected = plain_products(texts, items, idf)

    found = np.zeros_like(expected)
    for row in decontaminate.word_products(table, items, idf).collect():
        np.add.at(found, (row["first"], row["second"]), row["weight"])
    np.testing.assert_allclose(found, expected, rtol=1e-5)

    own = sum(np.outer(v, v) / (v @ v) for v in (np.bincount(w, minlength=len(idf)) * idf for w in items.words))
    values, vectors = np.linalg.eigh(own + expected * (len(items.words) / np.trace(expected)))
    space = decontaminate.latent_space(table, items, idf)
    np.testing.assert_allclose(space @ space.T, vectors @ np.diag(values**-0.5) @ vectors.T, atol=1e-5)


def test_words_and_copies_of_many_texts_at_once():
    items = decontaminate._read_items([SimpleNamespace(id=i, text=t, answer=None) for i, t in enumerate(["a b c", "b c", "c d", ""])])
    texts = ["x A, b c", None, "", "b", "c d a b", "c"]
    numbers = items.numbers_of_all(pa.array(texts))
    assert [n.tolist() for n in numbers] == [items.numbers(t or "").tolist() for t in texts]
    # No copy reaches from one text into the next.
    assert decontaminate.copy_search(items.words)(numbers) == [{0, 1}, set(), set(), set(), {2}, set()]


def test_pairs_of_few_words_are_added_up_in_place(spark):
    items = decontaminate._read_items([SimpleNamespace(id=0, text="a b c d", answer=None)])
    texts, idf = ["a b b x", "", "c", "x", "d a " * 40], np.linspace(0.5, 2, 4)
    table, found = spark.createDataFrame(list(enumerate(texts)), "id long, text string"), np.zeros((4, 4))
    for row in decontaminate.word_products(table, items, idf).collect():
        np.add.at(found, (row["first"], row["second"]), row["weight"])
    np.testing.assert_allclose(found, plain_products(texts, items, idf), rtol=1e-5)


def test_windows_without_enough_of_an_items_words_are_not_compared_in_order(monkeypatch):
    compared, plain = [], decontaminate.common_subsequence
    monkeypatch.setattr(decontaminate, "common_subsequence", lambda *args: compared.append(args) or plain(*args))
    words = [f"w{i}" for i in range(20)]
    items = decontaminate._read_items([SimpleNamespace(id=0, text=" ".join(words), answer=None)])
    leaks = decontaminate._search(items, np.eye(20, dtype=np.float32), np.ones(20), 0.5, 10)
    assert leaks(" ".join(words[:11] * 2)) == [] and not compared
    (found,) = leaks(" ".join([*words[:10], "other", *words[10:]]))
    assert compared and found[0] == 0 and found[2:] == (1.0, "copy")
