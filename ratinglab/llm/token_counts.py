"""Token counts of whole texts, as a public tokenizer file gives them.

Only the counts leave the Python workers. Texts go to the tokenizer in calls of about equal
size, and a long text is cut first where the tokenizer would start a new word anyway, so the
memory of a call is bounded and the counts of the pieces add up to the count of the text.
Where texts may be cut, each task remembers the counts of words, so a word that comes again
is looked up instead of tokenized.

Every row is counted, repeated ones too; a null or empty text has no tokens, and an empty
table gives an empty result. Other columns may have any name.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .rows import keyed_texts

#: Characters given to the tokenizer at once, and the length from which a text is cut.
CALL_CHARS = 1 << 20
PIECE_CHARS = 1 << 16
#: Characters of the words whose counts a task remembers.
KNOWN_CHARS = 1 << 22

#: Byte-level tokenizers never join what stands before white space to what follows, nor an
#: ideograph to the punctuation after it; their special strings hold neither.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])|(?<=[一-鿿ぁ-ゖ])(?=[，。、！？])")
#: The safe places before white space alone, which are found faster.
WORD_CUT = re.compile(r"(?=[ \n])(?<=\S)")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def load_counter(name: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to their token counts, and whether texts may be cut at safe places.

    ``name`` ends in ``.json`` for the tokenizers library, or in ``.model`` for sentencepiece.
    """
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    # A Spark task has one core, so the library must not start threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, layout = Tokenizer.from_buffer(content), json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = layout.get("pre_tokenizer") or {}
    cuttable = layout.get("normalizer") is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], cuttable


def word_by_word(count: Callable[[list[str]], list[int]], limit: int = KNOWN_CHARS) -> Callable[[list[str]], list[int]]:
    """``count`` for texts that may be cut at safe places: words counted before are not counted again.

    Once the remembered words have more than ``limit`` characters, they are forgotten.
    """
    known: dict[str, int] = {}
    held = 0

    def run(texts: list[str]) -> list[int]:
        nonlocal held
        parts = [WORD_CUT.split(text) for text in texts]
        new = list(set().union(*parts).difference(known))
        known.update(zip(new, count(new), strict=True))
        totals = [sum(map(known.__getitem__, words)) for words in parts]
        held += sum(map(len, new))
        if held > limit:
            known.clear()
            held = 0
        return totals

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_bytes`` of the text in UTF-8 and ``n_tokens``.

    ``tokenizer_path`` is a local file of the session; its content, a few megabytes at most,
    is sent to the executors.
    """
    with open(tokenizer_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((os.path.basename(tokenizer_path), file.read()))
    texts = keyed_texts(docs, id_col, text_col).select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    schema = texts.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, cuttable = load_counter(*shared.value)
        if cuttable:
            count = word_by_word(count)
        for batch in batches:
            totals, waiting, owners, held = [0] * batch.num_rows, [], [], 0

            def settle() -> None:
                for row, tokens in zip(owners, count(waiting), strict=True):
                    totals[row] += tokens
                waiting.clear()
                owners.clear()

            for row, text in enumerate(batch.column(2)):
                for piece in pieces(text.as_py()) if cuttable else [text.as_py()]:
                    waiting.append(piece)
                    owners.append(row)
                    held += len(piece)
                    if held >= CALL_CHARS:
                        settle()
                        held = 0
            settle()
            columns = [batch.column(0).cast(arrow.field(0).type), batch.column(1), pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return texts.mapInArrow(run, schema)
