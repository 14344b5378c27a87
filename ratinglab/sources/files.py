"""Text formats used for import and export: JSON Lines and CSV.

Parquet is the format between stages; JSON and CSV are only import and export formats.
Every reader takes a fixed schema so no inference pass runs over the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import list_names, path_exists

# Options that make a CSV folder round-trip text exactly: quotes are escaped by doubling,
# NULL is written as \N and '' as "" so the two stay distinct, and no white space is
# trimmed. A backslash at the start of a text is doubled, so the text \N is not NULL.
LOSSLESS_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan JSON Lines files; a given schema skips inference, absent fields read as NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("mode", "PERMISSIVE").json(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, replacing the folder; NULLs are written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def _per_text(schema: T.StructType, change: Callable[[Column], Column]) -> list[Column]:
    """All columns, with ``change`` applied to the text ones."""
    return [change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`") for f in schema]


def _unescaped(df: DataFrame) -> DataFrame:
    """Take off the backslash that :func:`write_csv` puts before a leading one, so that text ``\\N`` is not NULL."""
    return df.select(_per_text(df.schema, lambda c: F.regexp_replace(c, r"^\\\\", r"\\")))


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a headed CSV folder, replacing it, with options that keep text unchanged."""
    options = dict(LOSSLESS_CSV, header=str(header).lower())
    df.select(_per_text(df.schema, lambda c: F.regexp_replace(c, r"^\\", r"\\\\"))).write.mode("overwrite").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a schema; multi-line records allowed."""
    options = dict(LOSSLESS_CSV, header=str(header).lower(), multiLine="true", mode="PERMISSIVE")
    return _unescaped(spark.read.schema(schema).options(**options).csv(path))


def import_csv(spark: SparkSession, path: str, schema: T.StructType, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Load delivered CSV files and set malformed records aside instead of losing them.

    The files have a header, quoted text with backslash escapes, and records that may span
    lines. A record with too few or too many fields, or a value that does not fit its column's
    type, is malformed. All records are parsed once and written to ``out_path``, replacing it;
    returned are the well-formed records and the ``record`` text of the malformed ones, both as
    stored. Empty fields and empty text are NULL. Deliver many files: one task reads each.
    """
    parsed = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("_record", T.StringType())]))
        .options(header="true", multiLine="true", quote='"', escape="\\", nullValue="", mode="PERMISSIVE")
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", columnNameOfCorruptRecord="_record")
        .csv(path)
        .withColumn("_outcome", F.when(F.col("_record").isNull(), "loaded").otherwise("rejected"))
    )
    parsed.write.mode("overwrite").partitionBy("_outcome").parquet(out_path)
    stored = spark.read.schema(parsed.schema).parquet(out_path)
    loaded, rejected = (stored.where(F.col("_outcome") == name) for name in ("loaded", "rejected"))
    return loaded.drop("_record", "_outcome"), rejected.select(F.col("_record").alias("record"))


def read_csv_tolerant(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read multi-line, backslash-escaped CSV and drop records that do not fit the schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", "\\")
        .option("mode", "DROPMALFORMED")
        .csv(path)
    )


def read_result_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every ``*.csv`` part file of a result folder as one table.

    Other files (success markers, checksums) are skipped. A missing folder, or one with no
    CSV part, gives an empty table with the given columns instead of an error.
    """
    csv_parts = [n for n in list_names(spark, path) if n.endswith(".csv")]
    if not path_exists(spark, path) or not csv_parts:
        return spark.createDataFrame([], schema)
    options = dict(LOSSLESS_CSV, multiLine="true", mode="PERMISSIVE", pathGlobFilter="*.csv")
    return _unescaped(spark.read.schema(schema).options(**options).csv(path))
