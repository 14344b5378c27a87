"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def filled(column: str | Column) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the whole text, named ``id`` and ``text``; null texts are empty."""
    return docs.select(F.col(id_col).alias("id"), filled(text_col).alias("text"))


def frozen(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, for tables that several steps read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def bytes_of(values: pa.Array) -> tuple[np.ndarray, memoryview]:
    """The bytes of some texts in one piece, and where each text begins, with the end of the last; nulls are empty."""
    values = values.cast(pa.binary())
    if not len(values):
        return np.zeros(1, np.int32), memoryview(b"")
    starts = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    return starts - starts[0], memoryview(values.buffers()[2] or b"")[starts[0] : starts[-1]]


def words_in(texts: pa.Array, plain: bytes) -> tuple[np.ndarray, pa.Array]:
    """All words of some texts, in order: the place of each word's text, and the words in UTF-8.

    ``plain`` gives what each byte is read as; a space parts words. All texts are split at once,
    without a Python object for each word. A null text has no words.
    """
    starts, data = bytes_of(texts)
    read = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(starts), pa.py_buffer(bytes(data).translate(plain))])
    parts = pc.split_pattern(read, b" ")
    words = parts.flatten()
    some = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(parts).filter(some).to_numpy(), words.filter(some)


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``most_bytes``, or a single row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(sizes):
            end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def map_texts(texts: DataFrame, function: Callable[[str], tuple], columns: str) -> DataFrame:
    """Apply ``function`` to every text of an ``(id, text)`` table inside Arrow batches.

    ``columns`` is the DDL of what the function returns; the result has ``id`` before them.
    """
    schema = texts.select("id").schema
    for field in texts.sparkSession.createDataFrame([], columns).schema:
        schema = schema.add(field)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [function(text.as_py()) for text in batch.column(1)]
            made = zip(*found) if found else [[] for _ in arrow.names[1:]]
            values = [pa.array(list(v), type=f.type) for v, f in zip(made, list(arrow)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *values], schema=arrow)

    return texts.mapInArrow(run, schema)
