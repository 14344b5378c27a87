"""Corpus operators on whole tables against plain versions in memory."""

import collections
import hashlib
import os
import re

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglab.llm import chat, decontaminate, queries, simhash, warc

from .test_operators import prose, table


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", "Éa", "\x1f", "\xa0", " ", "\t", "\r\n", "\x0b", "word", "字"]), max_size=60).map("".join))
def test_fingerprints(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_fingerprints_of_long_texts():
    for words in (255, 258, 259, 2000):
        assert simhash.fingerprint(prose(words, words)) % 2**64 == plain_fingerprint(prose(words, words))


def test_archives_of_all_pages(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    latest = {}
    for page, payload in payloads.items():
        latest[payload] = max(page, latest.get(payload, page))
    expected = set()
    for page, payload in payloads.items():
        original = latest[payload] if len(payload) >= 1000 else page
        kind, refers_to = ("response", None) if original == page else ("revisit", original)
        expected.add((page, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers_to))
    found = [tuple(r) for r in queries.web_archives(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_repeated_pages_are_read_back_as_often(spark, scratch):
    long, short = prose(40_000, 3), prose(300, 4)
    pages = [(1, "http://a", long)] * 2 + [(2, "http://b", None)] * 2 + [(3, "http://c", short)] * 3 + [(4, "http://d", short)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    warc.write_archives(spark.read.parquet(f"{scratch}/pages.parquet"), f"{scratch}/w")
    found = [(r.record_id, bytes(r.payload).decode()) for r in warc.read_responses(warc.read_archives(spark, f"{scratch}/w")).collect()]
    assert sorted(found) == [("<urn:page:1>", long)] * 2 + [("<urn:page:2>", "")] * 2 + [("<urn:page:4>", short)]
    listed = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in queries.web_archives(spark, scratch).collect())
    assert listed == [(1, len(long), "response", None)] * 2 + [(2, 0, "response", None)] * 2 + [(3, len(short), "revisit", 4)] * 3 + [(4, len(short), "response", None)]


def test_all_conversations(spark, data_root):
    turns = spark.read.parquet(os.path.join(data_root, "sf0.01", "conversations.parquet"))
    by_id = collections.defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        by_id[r.conv_id].append((r.role or "", r.text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for key, said in by_id.items():
        trained = "".join(text for role, text in said if role == "assistant")
        expected[key] = (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)), len(trained), digest(trained))
    found = chat.read_conversations(chat.format_turns(turns)).collect()
    assert {r.id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("at_once", [1, 7])
def test_leaks_do_not_depend_on_how_many_items_are_compared_at_once(spark, at_once):
    items = [prose(10 + i, 700 + i) for i in range(30)]
    texts = [f"{prose(50, i)} {item} {prose(50, i + 99)}" for i, item in enumerate(items)] + [" ".join(w for i, w in enumerate(t.split()) if i % 9) for t in items]
    docs, benchmark = table(spark, texts), table(spark, items).withColumnRenamed("doc_id", "item_id")
    leaks = lambda **options: {(r.id, r.item_id, r.kind) for r in decontaminate.find_leaks(docs, benchmark, **options).collect()}
    found = leaks(items_at_once=at_once)
    assert found == leaks() and found >= {(i, i, "copy") for i in range(30)}
