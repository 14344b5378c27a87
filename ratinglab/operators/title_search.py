"""Suggestions for typed titles that match no served title exactly.

Titles are compared by the three-character parts they share, after case, punctuation and
spacing are evened out. Blocks of typed titles meet blocks of served ones, and each pair of
blocks passes on only the best few for each typed title. Pairs of titles are never stored or
shuffled, however many parts are common, and the suggestions are those of a complete comparison.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..sources.storage import ensure_checkpoint_dir
from .blocks import match_blocks, whole
from .sparse import best_overlaps

TYPED_BLOCK, SERVED_BLOCK = 65_536, 262_144
NOT_IN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def title_parts(title: str | Column) -> Column:
    """The distinct sequences of three code points of a title, lower-cased, each word set between single spaces.

    A title without letters and numbers has none.
    """
    words = F.btrim(F.regexp_replace(F.lower(title), NOT_IN_WORDS, " "))
    letters = F.split(F.concat(F.lit(" "), words, F.lit(" ")), "")
    parts = F.transform(F.slice(letters, 1, F.size(letters) - 2), lambda c, i: F.concat(c, F.get(letters, i + 1), F.get(letters, i + 2)))
    return F.when(words != "", F.array_distinct(parts)).otherwise(F.array().cast("array<string>"))


def _closest(n: int, least: float, schema: pa.Schema):
    """For a block of typed and one of served titles: the ``n`` closest served ones of each typed title."""

    def match(typed: pa.Table, served: pa.Table) -> pa.Table:
        if not typed.num_rows or not served.num_rows:
            return schema.empty_table()
        served = served.sort_by("title")
        query, item, share = best_overlaps(whole(typed, "parts"), whole(served, "parts"), n, least)
        return pa.table([typed.column("title").take(pa.array(query)), served.column("title").take(pa.array(item)), pa.array(share)], schema=schema)

    return match


def suggest_titles(typed: DataFrame, served: DataFrame, n: int = 5, least: float = 0.3) -> DataFrame:
    """``typed_title, rank, suggested_title, similarity``: up to ``n`` served titles for each typed one that equals none.

    Both tables have a ``title`` column; null and repeated titles are ignored. Similarity is
    the number of parts two titles share over the number of parts in either, at least
    ``least``; ties go to the title that comes first by code point.
    """
    both = typed.select("title", F.lit(True).alias("typed")).unionByName(served.select("title", F.lit(False).alias("typed")))
    titles = both.where("title is not null").groupBy("title").agg(F.min("typed").alias("typed"))
    ensure_checkpoint_dir(typed.sparkSession)
    titles = titles.select("typed", "title", F.transform(title_parts("title"), lambda part: F.xxhash64(part)).alias("parts")).where(F.size("parts") > 0).checkpoint()
    schema = T.StructType().add("typed_title", T.StringType()).add("suggested_title", T.StringType()).add("similarity", T.DoubleType())
    asked, listed = titles.where("typed").drop("typed"), titles.where("not typed").drop("typed")
    found = match_blocks(asked, listed, "title", "title", _closest(n, least, to_arrow_schema(schema)), schema, TYPED_BLOCK, SERVED_BLOCK)
    best = Window.partitionBy("typed_title").orderBy(F.desc("similarity"), "suggested_title")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= n).select("typed_title", "rank", "suggested_title", "similarity")
