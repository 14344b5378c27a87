"""Near-duplicate texts by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits: each is set if it is set in over half of the hashes of the text's
word shingles. Two texts are linked when their fingerprints differ in at most four bits.

To find such pairs without comparing all, a fingerprint is cut into three segments, and the
binary Golay code maps a segment to a codeword index. The code is perfect, so the codewords
near a segment (those it decodes to after flipping one bit or none) are one or six, and two
segments up to two bits apart always share one. With at most four differing bits in all,

* either one segment is equal and another differs in at most two bits: the key is the equal
  segment whole with a nearby codeword of the other;
* or two segments differ in exactly one bit and the third in one or two: the key is a
  codeword of each of the two with one third of the remaining segment, of which one is
  untouched. One bit changes a segment's parity, so the even one needs only its own codeword.

Fingerprints that meet under a key are compared bit by bit. Only distinct fingerprints are
keyed, and those under one key send on a spanning set of links, not all pairs. Fingerprints
within four bits of a common one number at most 679,121, which bounds what near copies of
one text can add to a key.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..operators.joins import hot_keys_from_counts, short_list, shuffle_partitions, skew_join
from .rows import frozen, keyed_texts, map_texts

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Lowest bit and width of each segment, and of each third of a segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
THIRDS = ((0, 7), (7, 7), (14, 8))
#: Generator polynomial of the binary Golay code of 12 data and 11 check bits.
GOLAY = 0b110001110101


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = xxhash.xxh64_digest(joined, SEED)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: 1 - shingle_words].tolist(), ends[shingle_words - 1 :].tolist(), strict=True)
        digest, seed = xxhash.xxh64_digest, SEED
        hashes = b"".join([digest(joined[a:b], seed) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    counts = sum(bits[i : i + 255].sum(axis=0, dtype=np.uint8).astype(np.int64) for i in range(0, len(bits), 255))
    return int(np.packbits(counts * 2 > len(bits)).view(">i8")[0])


@functools.cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of every data word, and the data part of the error behind every syndrome."""

    def check(word: int) -> int:
        for shift in range(22, 10, -1):
            if word >> shift & 1:
                word ^= GOLAY << (shift - 11)
        return word

    checks = np.array([check(data << 11) for data in range(1 << 12)])
    single = [1 << i for i in range(23)]
    errors = [0, *single]
    errors += [a | b for i, a in enumerate(single) for b in single[:i]]
    errors += [a | b | c for i, a in enumerate(single) for j, b in enumerate(single[:i]) for c in single[:j]]
    fix = np.zeros(1 << 11, dtype=np.int64)
    for error in errors:
        fix[check(error)] = error >> 11
    return checks, fix


def codeword(segment: np.ndarray) -> np.ndarray:
    """Index of the codeword within three bits of each 23-bit word."""
    checks, fix = _golay_tables()
    data = segment >> 11
    return data ^ fix[(segment & 0x7FF) ^ checks[data]]


def near_codewords(segment: np.ndarray, width: int) -> np.ndarray:
    """Per word, the indexes reached with one bit flipped or none, each once; -1 fills up."""
    flips = np.array([0, *(1 << i for i in range(width))])
    found = np.sort(codeword(segment[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints and, for each key, the place of its fingerprint."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    near = [near_codewords(part, width) for part, (_, width) in zip(parts, SEGMENTS, strict=True)]
    one_off = []
    for part, codes in zip(parts, near, strict=True):
        even = np.bitwise_count(part) % 2 == 0
        one_off.append(np.where(even[:, None], np.where(np.arange(codes.shape[1]) == 0, codeword(part)[:, None], -1), codes))
    keys, places, kind = [], [], 0

    def add(codes: np.ndarray, rest: np.ndarray) -> None:
        nonlocal kind
        place, column = np.nonzero(codes >= 0)
        keys.append((np.int64(kind) << 58) | (codes[place, column] << 24) | rest[place])
        places.append(place)
        kind += 1

    for i in range(3):
        for j in range(3):
            if i != j:
                add(near[j], parts[i])
        a, b = (one_off[k] for k in range(3) if k != i)
        both = np.where((a[:, :, None] >= 0) & (b[:, None, :] >= 0), a[:, :, None] << 12 | b[:, None, :], -1).reshape(len(bits), -1)
        for low, width in THIRDS:
            add(both, parts[i] >> low & ((1 << width) - 1))
    return np.concatenate(keys), np.concatenate(places)


def differing(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Number of differing bits; counted unsigned, as numpy counts the bits of absolute values."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all of ``prints`` within ``max_bits`` of each other, directly or through others."""
    left = prints
    while len(left) > 1:
        root, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            close = np.zeros(len(left), dtype=bool)
            for one in reached[:256]:
                close |= differing(left, one) <= max_bits
            reached = np.concatenate((reached[256:], left[close]))
            yield from ((int(root), int(one)) for one in left[close])
            left = left[~close]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for start in range(0, len(prints), 4096):
            part = prints[start : start + 4096]
            keys, places = search_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[places])], names=["key", "print"])


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by key; the last key of a batch waits for the next one."""
        key_rest, print_rest = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

        def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.empty(0, np.int64)
            sizes = np.diff(starts, append=len(keys))
            two = starts[sizes == 2]
            two = two[differing(prints[two], prints[two + 1]) <= max_bits]
            pairs = [np.stack((prints[two], prints[two + 1]), axis=1)]
            many = [link for i, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True) for link in spanning_links(np.sort(prints[i : i + n]), max_bits)]
            pairs.append(np.array(many, dtype=np.int64).reshape(-1, 2))
            pairs = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            if keys[-1] == keys[0] and (not len(key_rest[0]) or key_rest[0][0] == keys[0]):
                key_rest.append(keys)
                print_rest.append(prints)
                continue
            keys, prints = np.concatenate((*key_rest, keys)), np.concatenate((*print_rest, prints))
            cut = np.searchsorted(keys, keys[-1])
            yield linked(keys[:cut], prints[:cut])
            key_rest, print_rest = [keys[cut:]], [prints[cut:]]
        yield linked(np.concatenate(key_rest), np.concatenate(print_rest))

    return run


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``print``, the fingerprint as a signed number, for every row."""
    return map_texts(keyed_texts(docs, id_col, text_col), lambda text: (fingerprint(text, shingle_words),), "print long")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``print`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` (four or
    fewer) differing bits. Rows without an id belong to components like any other.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    rows = frozen(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = frozen(rows.groupBy("print").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    keys = distinct.select("print").mapInArrow(_keyed, "key long, print long")
    links = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long")
    roots = components(links).withColumnRenamed("node", "print")
    rooted = frozen(distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("m"))
    parts = shuffle_partitions(docs)
    hot_roots = short_list(hot_keys_from_counts(first.select("root", "m"), ["root"], "m", parts))
    named = skew_join(rooted, first.drop("m"), "root", hot=hot_roots)
    hot = short_list(hot_keys_from_counts(distinct.select("print", "n"), ["print"], "n", parts))
    return skew_join(rows, named.select("print", "component_id"), "print", hot=hot).select("id", "print", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the smallest id of each component only; components without any id stay whole."""
    found = near_copies(docs, id_col, text_col, **options)
    dropped = found.where(~F.col("id").eqNullSafe(F.col("component_id"))).select("id").distinct()
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["id"]), "left_anti")
