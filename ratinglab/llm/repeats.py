"""Removing text that an earlier document already has, byte by byte.

Every byte covered by a ``LENGTH``-byte string that also starts in a document with a smaller
id is removed; the first document keeps it. Strings are judged on the input.

Matches come from longest previous factors: in suffix order, the previous and the next suffix
of a smaller document show whether an earlier match is long enough. Only ``LENGTH`` bytes
matter, so suffixes are ordered by so many (*windows*), and no task needs them all. The
smallest hash among the ``GRAM``-byte strings inside a window is the same wherever the window
occurs, so consecutive windows that share it (a *segment*, about 14 windows) can be looked up
apart from the others:

1. each block of documents sends four bytes of every such hash; those in two documents or
   more come back;
2. each block sends its distinct segments under these hashes, with the first document that
   has them. Their windows are put in suffix order and matched with earlier documents;
3. each block gets back, for its segments, the windows that an earlier document has, and the
   segment's first document, which alone keeps the others.

A passage in very many documents is sent once a block, so it never meets in one task. Around
its edges every document has segments of its own under the same hash; once these exceed
``SPLIT_BYTES``, they are cut into their windows, which are dealt out by their own bytes.
Hashes only choose candidates and name segments (64 bits within a bucket); windows are
compared by their bytes. Rows without an id come after all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import shuffle_partitions
from .rows import filled

LENGTH, GRAM = 50, 24
BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 8 << 20
#: Segments under one hash are cut beyond so many bytes; a block counts those of hashes that it has so often.
SPLIT_BYTES, OFTEN = 1 << 20, 8
SLICE = 1 << 16
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
EARLIEST, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def window_hashes(data: np.ndarray) -> np.ndarray:
    """For every window of ``LENGTH`` bytes, the smallest hash of a ``GRAM``-byte string in it."""
    found = np.empty(max(0, len(data) - LENGTH + 1), dtype=np.uint64)
    for start in range(0, len(found), SLICE):
        h = data[start : start + SLICE + LENGTH - 1].astype(np.uint64) + np.uint64(1)
        for n in (1, 2, 4):
            h = h[:-n] * _power(n) + h[n:]
        eight, h = h, h[:-8] * _power(8) + h[8:]
        h = h[:-8] * _power(8) + eight[16:]
        h ^= h >> np.uint64(31)
        h *= MIX
        h ^= h >> np.uint64(32)
        for n in (1, 2, 4, 8):
            h = np.minimum(h[:-n], h[n:])
        rest = LENGTH - GRAM + 1 - 16
        found[start : start + SLICE] = np.minimum(h[:-rest], h[rest:])
    return found


class Block:
    """The texts of one block end to end, and their segments."""

    def __init__(self, table: pa.Table):
        texts = table.column("text").combine_chunks().cast(pa.large_binary())
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
        self.starts, self.ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        self.ids = table.column("order").to_numpy()
        hashes = window_hashes(self.data)
        # Windows that lie within one document; between two documents at least one is not.
        inside, long = np.zeros(len(hashes) + 1, dtype=np.int8), self.ends - self.starts >= LENGTH
        inside[self.starts[long]] += 1
        inside[self.ends[long] - LENGTH + 1] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        edge = np.ones(len(hashes), dtype=bool)
        edge[1:] = (hashes[1:] != hashes[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(edge)
        windows = np.diff(edges, append=len(hashes))
        self.at, self.windows = edges[inside[edges]], windows[inside[edges]]
        self.text = np.searchsorted(self.starts, self.at, side="right") - 1
        self.hash = hashes[self.at] * MIX
        self.cut = np.zeros(len(self.at), dtype=bool)

    def keys(self, buckets: int) -> np.ndarray:
        """Each segment's bucket and the four bytes of its hash that are sent."""
        return _bucket(self.hash, buckets).astype(np.uint64) << np.uint64(32) | (self.hash & np.uint64(0xFFFFFFFF))

    def cut_up(self, split: np.ndarray, buckets: int) -> None:
        """Put single windows in the place of the segments whose key is in ``split``."""
        if not len(split):
            return
        cut = np.isin(self.keys(buckets), split)
        n = np.where(cut, self.windows, 1)
        owner = np.repeat(np.arange(len(n)), n)
        self.at = self.at[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        self.windows = np.where(cut, 1, self.windows)[owner]
        self.text, self.hash, self.cut = self.text[owner], self.hash[owner], cut[owner]

    def names(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """A 64-bit hash of each chosen segment's bytes, from running sums; the same in every block."""
        powers = np.full(len(self.data) + 1, BASE, dtype=np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        at = self.at[chosen]
        name = (sums[at + self.windows[chosen] + LENGTH - 1] - sums[at]) * (powers[len(self.data) - at] * _power(-len(self.data)))
        return name ^ name >> np.uint64(29)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)


def _packed(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(values, starts[1:])]


def _unpacked(table: pa.Table, column: str, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in table.column(column)]


def _keys(table: pa.Table, column: str) -> np.ndarray:
    """Sorted keys, as ``Block.keys`` has them, of the hashes sent back to a block."""
    sent = zip(table.column("bucket").to_pylist(), _unpacked(table, column, np.uint32), strict=True)
    return np.sort(np.concatenate([np.uint64(b) << np.uint64(32) | h.astype(np.uint64) for b, h in sent]))


def _first_of(values: np.ndarray) -> np.ndarray:
    """Where a new value starts in a sorted array."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)


def _distinct_bytes(block: Block, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For runs of ``order`` (segments with one hash) that are long, the bytes of their distinct segments; else 0."""
    n = np.diff(first, append=len(order))
    n_often = np.where(n >= OFTEN, n, 0)
    run = np.repeat(np.arange(len(n)), n_often)
    if not len(run):
        return np.zeros(len(n), dtype=np.uint32)
    chosen = order[np.repeat(n >= OFTEN, n)]
    name = block.names(chosen)
    by_name = np.lexsort((name, run))
    new = np.ones(len(run), dtype=bool)
    new[1:] = (name[by_name][1:] != name[by_name][:-1]) | (run[by_name][1:] != run[by_name][:-1])
    distinct = by_name[new]
    size = np.bincount(run[distinct], weights=block.windows[chosen[distinct]] + LENGTH - 1, minlength=len(n))
    return np.where(size >= OFTEN * LENGTH, size, 0).astype(np.uint32)


def _send_hashes(buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        block = Block(table)
        hashes, ids = block.hash, block.ids[block.text]
        order = np.lexsort((ids, hashes, _bucket(hashes, buckets)))
        hashes, ids = hashes[order], ids[order]
        first = _first_of(hashes)
        shared = np.maximum.reduceat(ids, first) != ids[first] if len(first) else np.empty(0, bool)
        hashes = hashes[first]
        bucket = _bucket(hashes, buckets)
        starts = _first_of(bucket)
        sizes = np.stack((hashes.astype(np.uint32), _distinct_bytes(block, order, first)), axis=1)
        return pa.table(
            {
                "bucket": pa.array(bucket[starts], pa.int32()),
                "block": pa.array([key[0].as_py()] * len(starts), pa.int32()),
                "hashes": pa.array(_packed(hashes.astype(np.uint32), starts) if len(starts) else [], pa.binary()),
                "shared": pa.array([np.packbits(x).tobytes() for x in np.split(shared, starts[1:])] if len(starts) else [], pa.binary()),
                "sizes": pa.array([x[x[:, 1] > 0].tobytes() for x in np.split(sizes, starts[1:])] if len(starts) else [], pa.binary()),
            }
        )

    return run


def _find_shared(split_bytes: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        sent = _unpacked(table, "hashes", np.uint32)
        flags = [np.unpackbits(f, count=len(h)).astype(bool) for h, f in zip(sent, _unpacked(table, "shared", np.uint8), strict=True)]
        values = np.sort(np.concatenate([*sent, *(h[f] for h, f in zip(sent, flags, strict=True))]))
        twice = np.unique(values[1:][values[1:] == values[:-1]])
        often, size = np.concatenate(_unpacked(table, "sizes", np.uint32)).reshape(-1, 2).T
        often, place = np.unique(often, return_inverse=True)
        large = often[np.bincount(place, weights=size, minlength=len(often)) > split_bytes]
        found, split = [], []
        for hashes in sent:
            place = np.minimum(np.searchsorted(twice, hashes), max(0, len(twice) - 1))
            own = hashes[twice[place] == hashes] if len(twice) else hashes[:0]
            found.append(own.tobytes())
            split.append(own[np.isin(own, large)].tobytes() if len(large) else b"")
        columns = {"hashes": pa.array(found, pa.binary()), "split": pa.array(split, pa.binary())}
        answer = pa.table({"bucket": table.column("bucket"), "block": table.column("block"), **columns})
        return answer.filter(pa.array([len(f) > 0 for f in found], pa.bool_()))

    return run


def _send_segments(buckets: int):
    def run(key: tuple, texts: pa.Table, shared: pa.Table) -> pa.Table:
        names = ("bucket", "block", "names", "firsts", "windows", "bytes", "split")
        kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 5)
        empty = pa.schema(list(zip(names, kinds, strict=True))).empty_table()
        if not len(shared) or not len(texts):
            return empty
        block = Block(texts)
        wanted, split = _keys(shared, "hashes"), _keys(shared, "split")
        block.cut_up(split, buckets)
        own = block.keys(buckets)
        chosen = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own)
        name, ids = block.names(chosen), block.ids[block.text[chosen]]
        bucket = _bucket(np.where(block.cut[chosen], name * MIX, block.hash[chosen]), buckets)
        order = np.lexsort((ids, name, bucket))
        order = order[_first_of(name[order])]
        name, ids, chosen, bucket = name[order], ids[order], chosen[order], bucket[order]
        at, windows, starts = block.at[chosen], block.windows[chosen], _first_of(bucket)
        raw = block.data.tobytes()
        spans = list(zip(at.tolist(), (at + windows + LENGTH - 1).tolist(), strict=True))
        parts = [b"".join([raw[a:b] for a, b in spans[i:j]]) for i, j in zip(starts, [*starts[1:], len(at)], strict=True)]
        columns = [bucket[starts], [key[0].as_py()] * len(starts), _packed(name, starts), _packed(ids, starts), _packed(windows.astype(np.uint32), starts), parts]
        columns.append([split.tobytes(), *[b""] * (len(starts) - 1)])  # comes back to the block with what was found
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return run


def earlier_matches(data: np.ndarray, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the ``LENGTH`` bytes starting at each of ``at`` also start in a document with a smaller id.

    That is whether the longest previous factor there has ``LENGTH`` bytes or more: in suffix
    order, the nearest suffix before or after it that lies in an earlier document shares as
    many bytes with it as any earlier one does.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    keys = [np.ascontiguousarray(words[at + shift]).view(">u8").ravel().astype(np.uint64) for shift in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort(keys[::-1])
    # Neighbours in suffix order that have fewer bytes in common part it into runs.
    parted = np.zeros(len(at), dtype=np.int64)
    for key in keys:
        key = key[order]
        parted[1:] |= key[1:] != key[:-1]
    run = np.cumsum(parted)
    rank = np.unique(ids, return_inverse=True)[1][order]
    # Later runs count lower, then higher, so that running minima start anew with each run.
    before, after = rank - run * len(at), rank + run * len(at)
    previous_smaller = np.minimum.accumulate(before) < before
    next_smaller = np.minimum.accumulate(after[::-1])[::-1] < after
    matched = np.empty(len(at), dtype=bool)
    matched[order] = previous_smaller | next_smaller
    return matched


def _match_segments(key: tuple, table: pa.Table) -> pa.Table:
    sent = _unpacked(table, "names", np.uint64)
    name, ids = np.concatenate(sent), np.concatenate(_unpacked(table, "firsts", np.int64))
    windows = np.concatenate(_unpacked(table, "windows", np.uint32)).astype(np.int64)
    data = np.concatenate(_unpacked(table, "bytes", np.uint8))
    begin = np.cumsum(windows + LENGTH - 1) - (windows + LENGTH - 1)
    order = np.lexsort((ids, name))
    order = order[_first_of(name[order])]  # each distinct segment with its first document
    name, ids, windows, begin = name[order], ids[order], windows[order], begin[order]
    owner = np.repeat(np.arange(len(name)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    # Windows that an earlier document has go everywhere, the others stay in the segment's first document.
    first = np.where(earlier_matches(data, begin[owner] + offset, ids[owner]), EARLIEST, ids[owner])
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (first[1:] != first[:-1])
    runs = np.flatnonzero(new)
    run_name, run_from, run_first = name[owner[runs]], offset[runs].astype(np.uint32), first[runs]
    run_size = np.diff(runs, append=len(owner)).astype(np.uint32)
    columns = {"names": [], "from": [], "size": [], "firsts": []}
    for wanted in sent:
        low, high = np.searchsorted(run_name, wanted), np.searchsorted(run_name, wanted, side="right")
        n = high - low
        take = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        for column, values in zip(columns, (run_name, run_from, run_size, run_first), strict=True):
            columns[column].append(values[take].tobytes())
    return pa.table({"block": table.column("block"), **{k: pa.array(v, pa.binary()) for k, v in columns.items()}, "split": table.column("split")})


def _remove(buckets: int):
    def run(key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(texts)
        change = np.zeros(len(block.data) + 1, dtype=np.int64)
        if len(found) and len(block.at):
            block.cut_up(np.concatenate(_unpacked(found, "split", np.uint64)), buckets)
            names = np.concatenate(_unpacked(found, "names", np.uint64))
            order = np.argsort(names, kind="stable")
            names = names[order]
            start, size, first = (np.concatenate(_unpacked(found, c, t))[order] for c, t in (("from", np.uint32), ("size", np.uint32), ("firsts", np.int64)))
            own = block.names()
            low, high = np.searchsorted(names, own), np.searchsorted(names, own, side="right")
            n = high - low
            take = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            segment = np.repeat(np.arange(len(own)), n)
            earlier = first[take] < block.ids[block.text[segment]]
            take, segment = take[earlier], segment[earlier]
            begin = block.at[segment] + start[take]
            change += np.bincount(begin, minlength=len(change)) - np.bincount(begin + size[take] + LENGTH - 1, minlength=len(change))
        removed = np.cumsum(change[:-1]) > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        heads = block.starts[block.starts < block.ends]
        opens[heads] = removed[heads]
        total, spans = (np.concatenate(([0], np.cumsum(x))) for x in (removed, opens))
        kept, left = block.data[~removed].tobytes(), np.arange(len(removed) + 1) - total
        return pa.table(
            {
                "id": texts.column("id"),
                "n_bytes": pa.array(block.ends - block.starts, pa.int64()),
                "n_removed": pa.array(total[block.ends] - total[block.starts], pa.int64()),
                "n_spans": pa.array(spans[block.ends] - spans[block.starts], pa.int64()),
                "kept": pa.array([kept[a:b] for a, b in zip(left[block.starts], left[block.ends], strict=True)], pa.binary()),
            }
        )

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept``.

    ``kept`` holds the remaining bytes; a removed run may end inside a character.
    """
    total = docs.agg(F.sum(F.octet_length(filled(text_col)))).first()[0] or 0
    parts = shuffle_partitions(docs)
    blocks, buckets = max(2 * parts, total // BLOCK_BYTES), max(parts, total // BUCKET_BYTES)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST))).alias("order"),
        filled(text_col).alias("text"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(int(blocks))).cast("int").alias("block"),
    ).repartition(parts, "block")
    by_block = texts.groupBy("block")
    sent = by_block.applyInArrow(_send_hashes(buckets), "bucket int, block int, hashes binary, shared binary, sizes binary")
    shared = sent.groupBy("bucket").applyInArrow(_find_shared(split_bytes), "bucket int, block int, hashes binary, split binary")
    segments = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        _send_segments(buckets), "bucket int, block int, names binary, firsts binary, windows binary, bytes binary, split binary"
    )
    found = segments.groupBy("bucket").applyInArrow(_match_segments, "block int, names binary, from binary, size binary, firsts binary, split binary")
    return by_block.cogroup(found.groupBy("block")).applyInArrow(_remove(buckets), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
