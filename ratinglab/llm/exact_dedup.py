"""Exact deduplication in two passes with a Bloom filter.

Two texts are equal when they are identical after replacing each run of ASCII white space
by one space. The first pass hashes every text to three bits of one 64-bit word of a filter
and keeps the bits that at least two texts hit. The second pass looks every text up in that
filter: a text with a bit nobody else hit is unique and passes straight through, and only
the others are shuffled and compared by their SHA-256.

The filter has about 16 bits a text up to ``MAX_WORDS`` words, so what is broadcast has a
fixed bound. Beyond it more unique texts are taken for possible copies and join the shuffle;
the result stays the same. Everything runs as built-in DataFrame functions.

Ids identify documents: rows that repeat an id and its text are one document and share its
fate. Rows without an id stay only if no equal text has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import hot_keys_from_counts, shuffle_partitions, skew_join
from .rows import GAP, filled, frozen

MIN_WORDS = 1 << 10
MAX_WORDS = 1 << 21


def normalised(text_col: str) -> Column:
    """The text that decides equality."""
    return F.regexp_replace(filled(text_col), GAP, " ")


def filter_words(texts: int) -> int:
    """Number of 64-bit words for so many texts: a power of two with 16 bits a text, within bounds."""
    return min(MAX_WORDS, max(MIN_WORDS, 1 << max(0, (texts // 4 - 1).bit_length())))


def _word(key: str, words: int) -> Column:
    return F.col(key).bitwiseAND(F.lit(words - 1))


def _bits(key: str) -> list[Column]:
    return [F.shiftrightunsigned(key, s).bitwiseAND(F.lit(63)).cast("int") for s in (40, 46, 52)]


def repeat_filter(keys: DataFrame, words: int) -> DataFrame:
    """The filter ``(word, seen)`` of bits hit by two or more of the 64-bit hashes in ``keys.key``."""
    hits = keys.select(_word("key", words).alias("word"), F.explode(F.array_distinct(F.array(*_bits("key")))).alias("bit"))
    return (
        hits.groupBy("word", "bit")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("seen"))
    )


def mark_possible_copies(keys: DataFrame, seen: DataFrame, words: int) -> DataFrame:
    """``keys`` with ``possible``: whether the filter holds all bits of the row's ``key``."""
    one, two, three = (F.call_function("shiftleft", F.lit(1).cast("long"), b) for b in _bits("key"))
    mask = one.bitwiseOR(two).bitwiseOR(three)
    marked = keys.withColumn("word", _word("key", words)).join(F.broadcast(seen), "word", "left")
    return marked.withColumn("possible", F.coalesce(F.col("seen").bitwiseAND(mask) == mask, F.lit(False))).drop("word", "seen")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest id among equal texts, ``group_size`` their number, and
    ``kept`` marks the row that stays.
    """
    text = normalised(text_col)
    keys = frozen(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")))
    words = filter_words(keys.count())
    marked = mark_possible_copies(keys, repeat_filter(keys, words), words).drop("key")
    unique = marked.where(~F.col("possible")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    possible = marked.where("possible").drop("possible")
    groups = possible.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    hot = hot_keys_from_counts(groups.select("text_sha256", "group_size"), ["text_sha256"], "group_size", shuffle_partitions(docs))
    found = skew_join(possible, groups, "text_sha256", hot=hot).select("id", "keep_id", "group_size", "text_sha256")
    return unique.unionByName(found).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without later copies: of equal texts, the row with the smallest id stays.

    Unique rows never leave their partition; possible copies meet the list of first copies
    on text and id together, a key that no two documents share.
    """
    text = normalised(text_col)
    hashes = frozen(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("sha")))
    words = filter_words(hashes.count())
    seen = frozen(repeat_filter(hashes, words))
    first = mark_possible_copies(hashes, seen, words).where("possible").groupBy("sha").agg(F.min("id").alias("first_id"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text).alias("key")
    )
    marked = mark_possible_copies(rows, seen, words)
    possible = marked.where("possible").withColumn("sha", F.sha2(normalised("text"), 256))
    left, right = possible.alias("p"), first.alias("f")
    kept = left.join(right, (F.col("p.sha") == F.col("f.sha")) & F.col("p.id").eqNullSafe(F.col("f.first_id")), "left_semi")
    return marked.where(~F.col("possible")).select("row.*").unionByName(kept.select("row.*"))
