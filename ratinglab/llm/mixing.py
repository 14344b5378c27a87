"""Mixing sources to target weights by entropy balancing.

Every source gets a share of a token budget in proportion to its weight, up to a ceiling of
``max_copies`` times its own size; what a ceiling cuts off is shared again by weight. Within
a source, documents get the rates closest in relative entropy to one copy each whose tokens
meet the target: ``rate = min(max_copies, exp(tilt * size))``. The dual in the tilts, one per
source, is convex. Each Newton iteration is a Spark job that adds up the words at the present
tilts, and their slopes, over a histogram of document sizes; the driver holds one row per source.
Rates become whole copies by carrying the rounding error from size to size.

The size of a document is its number of words. Draws depend only on ids, so reruns agree.
Rows without a source form a source of their own, weighed last. Repeated rows and rows that
share an id each count as a document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .rows import WORD, filled, frozen

#: Documents of one source and size are rounded in so many groups, so that a size shared by
#: very many documents does not meet in one task.
SLICES = 64
#: Rounding errors are carried over about so many groups of a source at a time.
ROUNDED_TOGETHER = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, max_copies: int) -> DataFrame:
    """Per source: ``source``, ``source_size`` and ``target`` tokens.

    ``weights`` repeat over the sources in code-point order, null last. With the sources
    sorted by ceiling over weight, the shared level is found from running sums.
    """
    # One row per source, so the windows over the whole table stay small.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = totals.withColumn("place", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int") + 1)
    )
    by_ratio = Window.orderBy(F.col("ceiling") / F.col("weight"), "place")
    whole = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.lit(budget) * F.sum("source_size").over(whole) - F.coalesce(F.sum("ceiling").over(below), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    )
    shared = weighed.withColumn("ceiling", F.col("source_size") * float(max_copies)).withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))
    shared = shared.withColumn("level", F.first(fits, ignorenulls=True).over(whole))
    target = F.coalesce(F.least(F.col("ceiling"), F.col("level") * F.col("weight")), F.col("ceiling"))
    return shared.select("source", "source_size", target.alias("target"))


def tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Per source: the ``tilt`` whose rates ``min(max_copies, exp(tilt * size))`` meet its ``target``, and its ``lanes``.

    ``cells`` has ``n`` documents per ``source`` and ``size``. Newton steps on the convex dual
    start at one copy each and halve the bracket where they would leave it. ``lanes`` says over
    how many groups the source's rounding can be spread.
    """
    same = F.col("source").eqNullSafe(F.col("aimed_source"))
    words, top = F.col("size") * F.col("n"), float(np.log(max_copies))
    smallest = F.min(F.when(F.col("size") > 0, F.col("size")))
    facts = cells.groupBy("source").agg(F.count(F.lit(1)).alias("cells"), smallest.alias("smallest"), F.sum(words).alias("words"))
    facts = facts.join(targets.select(F.col("source").alias("aimed_source"), "target"), same).drop("aimed_source").toPandas()
    size, target = facts["smallest"].fillna(1).to_numpy(float), facts["target"].to_numpy(float)
    low, high, tilt = -50.0 / size, (top + 1e-9) / size, np.zeros(len(facts))
    full = target >= max_copies * facts["words"].to_numpy(float) * (1 - 1e-12)
    tilt = np.where(full, high, np.where(target <= 0, low, tilt))
    place = np.arange(len(facts))
    source_type = to_arrow_schema(cells.select("source").schema).field(0).type

    def table(chosen: np.ndarray, **columns: np.ndarray) -> DataFrame:
        sources = pa.array(facts["source"][chosen], source_type, from_pandas=True)
        return cells.sparkSession.createDataFrame(pa.table({"aimed_source": sources, **{k: pa.array(v[chosen]) for k, v in columns.items()}}))

    open_ones = np.flatnonzero(~full & (target > 0))
    for _ in range(200):
        if not len(open_ones):
            break
        power = F.col("size") * F.col("tilt")
        tilted = words * F.exp(F.least(power, F.lit(top)))
        sums = cells.join(table(open_ones, place=place, tilt=tilt), same).groupBy("place").agg(
            F.sum(tilted).alias("words"), F.sum(F.when(power < top, tilted * F.col("size")).otherwise(0.0)).alias("slope")
        ).toPandas()
        at, slope = sums["place"].to_numpy(), sums["slope"].to_numpy(float)
        gap = sums["words"].to_numpy(float) - target[at]
        wrong = np.abs(gap) > 1e-9 * target[at]
        at, slope, gap = at[wrong], slope[wrong], gap[wrong]
        low[at], high[at] = np.where(gap < 0, tilt[at], low[at]), np.where(gap < 0, high[at], tilt[at])
        step = tilt[at] - gap / np.where(slope > 0, slope, np.nan)
        step = np.where((low[at] < step) & (step < high[at]), step, (low[at] + high[at]) / 2)
        # Sums differ in their last digits from run to run; the tilts should not.
        tilt[at] = [float(f"{value:.12g}") for value in step]
        open_ones = np.sort(at)
    lanes = np.clip(facts["cells"].to_numpy(np.int64) // ROUNDED_TOGETHER, 1, SLICES)
    return table(place, tilt=tilt, lanes=lanes)


def whole_copies(size: np.ndarray, count: np.ndarray, rate: np.ndarray, max_copies: int) -> np.ndarray:
    """Copies for each group of ``count`` equal documents, largest sizes first, carrying the error in tokens."""
    copies, error = np.zeros(len(size), dtype=np.int64), 0.0
    for i in np.argsort(-size, kind="stable"):
        if size[i] == 0:
            copies[i] = count[i]
            continue
        wanted = count[i] * rate[i] + error / size[i]
        copies[i] = min(max(round(wanted), 0), max_copies * count[i])
        error = (wanted - copies[i]) * size[i]
    return copies


def _placed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``docs`` with what decides a row's copies: its source, size, draw and group of equal sizes."""
    draw = F.xxhash64(F.lit("mix"), F.col(id_col))
    return docs.withColumns({
        "_mix_source": F.col(source_col),
        "_mix_size": F.regexp_count(filled(text_col), F.lit(WORD)).cast("long"),
        "_mix_draw": draw,
        "_mix_slice": F.pmod(draw, F.lit(SLICES)).cast("int"),
    })


def _planned(placed: DataFrame, weights: tuple[float, ...], budget: float, max_copies: int) -> DataFrame:
    """Per source, size and slice: the ``n`` documents and the ``total`` copies they get together."""
    cells = placed.groupBy(F.col("_mix_source").alias("source"), F.col("_mix_size").alias("size"), F.col("_mix_slice").alias("slice"))
    cells = frozen(cells.agg(F.count(F.lit(1)).alias("n")))
    targets = source_targets(cells.select("source", (F.col("size") * F.col("n")).alias("size")), weights, budget, max_copies)

    def round_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "slice"], ignore_index=True)
        size, count = group["size"].to_numpy(float), group["n"].to_numpy(np.int64)
        rate = np.exp(np.minimum(group["tilt"].to_numpy() * size, np.log(max_copies)))
        group["total"] = whole_copies(size, count, rate, max_copies)
        return group[["source", "size", "slice", "n", "total", "source_size", "target"]]

    same = F.col("source").eqNullSafe(F.col("aimed_source"))
    targets = frozen(targets)
    planned = cells.join(tilts(cells, targets, max_copies), same).drop("aimed_source")
    planned = planned.join(targets.withColumnRenamed("source", "aimed_source"), same).drop("aimed_source")
    schema = f"source {dict(cells.dtypes)['source']}, size long, slice int, n long, total long, source_size long, target double"
    return planned.groupBy("source", F.col("slice") % F.col("lanes")).applyInPandas(round_up, schema)


def _with_copies(placed: DataFrame, planned: DataFrame, ties: list[str | Column]) -> DataFrame:
    """Every row of ``placed`` with its ``_mix_copies``: a cell's copies are dealt out by draw."""
    cell = ["_mix_source", "_mix_size", "_mix_slice"]
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("_mix_draw", *ties))
    plan = planned.select([F.col(c).alias(f"_plan_{c}") for c in planned.columns])
    same = F.col("_mix_source").eqNullSafe(F.col("_plan_source")) & (F.col("_mix_size") == F.col("_plan_size")) & (F.col("_mix_slice") == F.col("_plan_slice"))
    extra = (F.col("_mix_place") <= F.col("_plan_total") % F.col("_plan_n")).cast("long")
    dealt = placed.withColumn("_mix_place", place).join(plan, same)
    return dealt.withColumn("_mix_copies", F.floor(F.col("_plan_total") / F.col("_plan_n")) + extra)


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """One row per document: ``id``, ``size``, ``source_size``, ``target`` and ``copies`` in the mix."""
    placed = _placed(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text")), "id", "text", "source")
    placed = frozen(placed.drop("text"))
    dealt = _with_copies(placed, _planned(placed, weights, budget, max_copies), ["id"])
    return dealt.select("id", F.col("_mix_size").alias("size"), *[F.col(f"_plan_{c}").alias(c) for c in ("source_size", "target")], F.col("_mix_copies").alias("copies"))


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    copies_col: str = "copies",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with their number of copies.

    Each row counts by itself, so rows that share an id, or have none, are neither lost nor
    multiplied. A column of ``docs`` named like ``copies_col`` is replaced.
    """
    placed = _placed(docs, id_col, text_col, source_col)
    planned = frozen(_planned(placed, weights, budget, max_copies))
    taken = _with_copies(placed, planned, [F.xxhash64(F.col(text_col))]).where("_mix_copies > 0")
    return taken.withColumn(copies_col, F.col("_mix_copies")).select(*dict.fromkeys([*docs.columns, copies_col]))
