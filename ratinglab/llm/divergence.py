"""How far the word use of each source is from the other sources of its language.

Only terms that occur in enough documents of a language count. They are found by refining
byte prefixes: each level doubles the length of the prefixes, counts the documents that hold
each one, and drops the words of every prefix that too few documents hold. A word shorter
than its level's prefix is complete. Rare long words thus leave after one or two levels without
ever being counted one by one, and only the terms that remain are counted by source.

What a level keeps is told to the next as a bit filter of at most ``FILTER_BITS`` bits. A
word that the filter lets through by chance is counted exactly one level later, or dropped
by a join at the end, so the filter affects the work and never the result.

Every row of the table is a document, repeated rows too. Null texts, languages and sources
count as empty ones; an empty table gives an empty result. Other columns may have any name.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import join, shared_root
from .rows import bytes_of, filled, in_slices, words_in

#: Bytes of the shortest prefixes.
FIRST_LEVEL = 8
#: The filter takes 16 bits for each kept prefix, up to this many (32 MB).
FILTER_BITS = 1 << 28
CHUNK_BITS = 1 << 16
#: Bytes of text that a task takes apart at once.
SLICE_BYTES = 8 << 20
#: Distinct counts that a task holds before it passes them on, and how many it passes on at once.
HELD_COUNTS, ROWS_AT_ONCE = 2_000_000, 50_000
#: Terms compared at once between all sources of a language.
BLOCK_TERMS = 1024

#: A term is a run of letters A to Z and characters beyond ASCII; other bytes part terms.
TERM_BYTES = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _stored(df: DataFrame, *names: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later plans know its size."""
    path = join(shared_root(df.sparkSession), "ratinglab", "divergence", *names)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hashes(items: pa.Array) -> np.ndarray:
    """A 64-bit number for each of some byte strings."""
    starts, data = bytes_of(items)
    sizes = np.diff(starts)
    powers = np.multiply.accumulate(np.full(sizes.max(initial=0), 0x9E3779B97F4A7C15, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * powers[np.arange(len(data)) - np.repeat(starts[:-1], sizes)], out=sums[1:])
    return np.diff(sums[starts])


def _places(langs: np.ndarray, items: np.ndarray, bits: int) -> np.ndarray:
    """Where a filter of ``bits`` bits marks items of languages, both given by their hashes."""
    mixed = (langs * np.uint64(0xD6E8FEB86659FD93) ^ items) * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed ^ mixed >> np.uint64(32)) & np.uint64(bits - 1)).astype(np.int64)


class _Slice:
    """The words of some rows as numbers: for each, its row and the place of the word in ``words``."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.row, words = words_in(batch.column("words"), TERM_BYTES)
        encoded = words.dictionary_encode()
        self.word, self.words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        langs = batch.column("lang").dictionary_encode()
        self.lang, self.langs = langs.indices.to_numpy().astype(np.int64), langs.dictionary


def _added_up(tables: list[pa.Table]) -> pa.Table:
    """Rows with equal values in all columns but the last, ``n``, as one row with the sum."""
    table = pa.concat_tables(tables)
    return table.group_by(table.column_names[:-1], use_threads=False).aggregate([("n", "sum")]).rename_columns(table.column_names)


def _added_up_in_tasks(count: Callable[[pa.RecordBatch], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The counts of all slices of a task, added up while there are few enough to hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part in in_slices(batches, "words", SLICE_BYTES):
            held.append(count(part))
            if sum(map(len, held)) > HELD_COUNTS:
                held = [_added_up(held)]
                if len(held[0]) > HELD_COUNTS // 2:
                    yield from held.pop().to_batches(ROWS_AT_ONCE)
        if held:
            yield from _added_up(held).to_batches(ROWS_AT_ONCE)

    return run


def _count_prefixes(level: int) -> Callable[[pa.RecordBatch], pa.Table]:
    """Per language and prefix: the documents that hold it."""

    def count(batch: pa.RecordBatch) -> pa.Table:
        part = _Slice(batch)
        prefixes = pc.binary_slice(part.words, 0, level).dictionary_encode()
        size = max(len(prefixes.dictionary), 1)
        held = pc.unique(pa.array(part.row * size + prefixes.indices.to_numpy()[part.word])).to_numpy()
        row, prefix = np.divmod(held, size)
        cells = pc.value_counts(pa.array(part.lang[row] * size + prefix))
        lang, prefix = np.divmod(cells.field(0).to_numpy(), size)
        return pa.table({"lang": part.langs.take(pa.array(lang)), "item": prefixes.dictionary.take(pa.array(prefix)), "n": cells.field(1)})

    return count


def _count_terms(kept: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[pa.RecordBatch], pa.Table]:
    """Per language, source and kept term: its occurrences."""

    def count(batch: pa.RecordBatch) -> pa.Table:
        part, sources = _Slice(batch), batch.column("source").dictionary_encode()
        size, names = max(len(part.words), 1), len(sources.dictionary)
        group = part.lang * names + sources.indices.to_numpy()
        cells = pc.value_counts(pa.array(group[part.row] * size + part.word))
        group, word = np.divmod(cells.field(0).to_numpy(), size)
        lang, source = np.divmod(group, names)
        stay = kept(_hashes(part.langs)[lang], _hashes(part.words)[word])
        taken = {"lang": (part.langs, lang), "source": (sources.dictionary, source), "item": (part.words, word)}
        columns = {name: values.take(pa.array(places[stay])) for name, (values, places) in taken.items()}
        return pa.table(columns | {"n": cells.field(1).filter(pa.array(stay))})

    return count


def _keep_words(level: int, kept: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents reduced to their words whose prefix of ``level`` bytes was kept; those without any leave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "words", SLICE_BYTES):
            part = _Slice(batch)
            long = pc.greater_equal(pc.binary_length(part.words), level).to_numpy(zero_copy_only=False)[part.word]
            row, word = part.row[long], part.word[long]
            stay = kept(_hashes(part.langs)[part.lang[row]], _hashes(pc.binary_slice(part.words, 0, level))[word])
            row, word = row[stay], word[stay]
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)), pa.int32()), part.words.take(pa.array(word)))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row[starts])), pc.binary_join(lists, b" ")], names=["lang", "words"])

    return run


def _item_filter(items: DataFrame) -> Callable[[np.ndarray, np.ndarray], np.ndarray] | None:
    """Tells by the hashes of languages and prefixes or terms which can be among ``items``; None if there are none."""
    size = items.count()
    if not size:
        return None
    bits = min(max(1 << (16 * size - 1).bit_length(), CHUNK_BITS), FILTER_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(*(_hashes(batch.column(name)) for name in ("lang", "item")), bits)
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in np.divmod(places, CHUNK_BITS)], names=["chunk", "bit"])

    def pack(key: tuple, chunk: pa.Table) -> pa.Table:
        marks = np.zeros(CHUNK_BITS, bool)
        marks[chunk.column("bit").to_numpy()] = True
        return pa.table({"chunk": pa.array([key[0].as_py()], pa.int64()), "marks": pa.array([np.packbits(marks, bitorder="little").tobytes()])})

    placed = items.select("lang", "item").mapInArrow(place, "chunk long, bit long")
    chunks = placed.groupBy("chunk").applyInArrow(pack, "chunk long, marks binary").collect()
    marks = bytearray(bits // 8)
    for row in chunks:
        start = row.chunk * (CHUNK_BITS // 8)
        marks[start : start + CHUNK_BITS // 8] = row.marks
    shared = items.sparkSession.sparkContext.broadcast(bytes(marks))

    def kept(langs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = _places(langs, hashes, bits)
        return (np.frombuffer(shared.value, np.uint8)[at >> 3] >> (at & 7) & 1).astype(bool)

    return kept


def frequent_terms(texts: DataFrame, min_documents: int = 30) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``occurrences`` of the terms in at least ``min_documents`` documents of the language.

    ``texts`` has the columns ``lang``, ``source`` and ``text``, none null.
    """
    run, complete = uuid.uuid4().hex, []
    whole_texts = texts.select("lang", "source", F.col("text").cast("binary").alias("words"))
    words = whole_texts.select("lang", "words")
    for step in itertools.count():
        level = FIRST_LEVEL << step
        found = words.mapInArrow(_added_up_in_tasks(_count_prefixes(level)), "lang string, item binary, n long").groupBy("lang", "item")
        often = found.agg(F.sum("n").alias("documents")).where(F.col("documents") >= min_documents)
        often = _stored(often.select("lang", "item"), run, f"prefixes-{level}")
        complete.append(often.where(F.octet_length("item") < level))
        kept = _item_filter(often.where(F.octet_length("item") == level))
        if kept is None:
            break
        words = _stored(words.mapInArrow(_keep_words(level, kept), words.schema), run, f"words-{level}")
    terms = functools.reduce(DataFrame.unionByName, complete)
    kept = _item_filter(terms) or (lambda langs, terms: np.zeros(len(terms), bool))
    counted = whole_texts.mapInArrow(_added_up_in_tasks(_count_terms(kept)), "lang string, source string, item binary, n long")
    counted = counted.groupBy("lang", "source", "item").agg(F.sum("n").alias("occurrences")).join(terms, ["lang", "item"])
    return _stored(counted.select("lang", "source", F.col("item").cast("string").alias("term"), "occurrences"), run, "terms")


def _smoothed(count: str | Column, total: str, terms: str, smoothing: int, scale: int) -> Column:
    """``1 + floor(scale * (count + smoothing) / (total + smoothing * terms))``, exact in decimals."""
    whole = lambda c, digits: (F.col(c) if isinstance(c, str) else c).cast(f"decimal({digits},0)")
    over = F.lit(scale).cast("decimal(10,0)") * whole((F.col(count) if isinstance(count, str) else count) + smoothing, 19)
    return F.call_function("div", over, whole(F.col(total) + smoothing * F.col(terms), 19)) + 1


def _distances(key: tuple, cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources of a language over one block of terms."""
    sources = sources.sort_values("source", ignore_index=True)
    columns = pd.Index(sources["source"]).get_indexer(cells["source"])
    rows, terms = pd.factorize(cells["term"])
    shares = np.tile(sources["unseen"].to_numpy(np.int64), (len(terms), 1))
    shares[rows, columns] = cells["share"].to_numpy(np.int64)
    n = len(sources)
    apart = np.concatenate([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(n)])
    names = sources["source"].to_numpy(object)
    other = ~np.eye(n, dtype=bool).ravel()
    return pd.DataFrame({"lang": key[0], "source": np.repeat(names, n)[other], "item": np.tile(names, n)[other], "value": apart[other]})


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = 30,
    smoothing: int = 5,
    scale: int = 1_000_000_000,
    top_terms: int = 50,
) -> DataFrame:
    """Per language and source: its distance from every other source, and the terms it favours.

    A term's share in a source is its smoothed relative frequency in units of ``1/scale``.
    Rows of part ``pair`` hold another source as ``item`` and the sum of the differences of all
    shares as ``value``; rows of part ``term`` the ``top_terms`` terms whose share exceeds that
    in the whole language the most. ``rank`` starts at 1 within each part, by ``value``
    descending, then ``item``.
    """
    texts = docs.select(*[filled(c).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    cells = frequent_terms(texts, min_documents)
    share = lambda count, total: _smoothed(count, total, "terms", smoothing, scale)
    by_term = cells.groupBy("lang", "term").agg(F.sum("occurrences").alias("lang_occurrences"))
    langs = by_term.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_occurrences").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = texts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    groups = _stored(groups, uuid.uuid4().hex, "groups")
    shares = cells.join(groups, ["lang", "source"]).withColumn("share", share("occurrences", "total"))

    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    blocked = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "share")
    unseen = F.when(F.col("terms") > 0, share(F.lit(0), "total")).otherwise(0)
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source", unseen.alias("unseen"))
    pairs = blocked.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
    pairs = pairs.applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    above = F.col("share") - share("lang_occurrences", "lang_total")
    favoured = shares.join(by_term, ["lang", "term"]).select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(favoured, "term").where(F.col("rank") <= top_terms))
