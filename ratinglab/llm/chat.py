"""Writing conversations as training text that can be read back exactly.

A turn is written as ``### Role: text`` and a closing line ``</turn>``. Control strings inside
a text are escaped with backslashes, and only where needed: each turn is parsed again after
writing and, while what comes back differs from the source, its conflicting strings are
escaped. Backslashes before a control string double, so text that already looks escaped
survives too. The loss mask covers the texts of assistant turns.

A conversation is the concatenation of its turns by number; equal numbers are ordered by role
and text. Null roles and texts count as empty. Reading streams over sorted turns and keeps
only running digests, so a conversation may have any number of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import filled, map_texts

OPEN, CLOSE = "### ", "</turn>"
#: Starts only where no backslash comes before, so a long run of them is read once.
CONTROL = re.compile(r"(?<!\\)(\\*)(###|</turn>)")
TURN = re.compile(r"### ([A-Z][a-z]*|<[0-9a-f]*>): (.*?)\n</turn>\n", re.DOTALL)
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put ``2n + 1`` backslashes before every control string that has ``n``."""
    return CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return CONTROL.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def _role_name(role: str) -> str:
    """Plain lower-case roles capitalised; any other role as hexadecimal UTF-8 in angle brackets."""
    return role.capitalize() if re.fullmatch("[a-z]+", role) else f"<{role.encode('utf-8', 'surrogatepass').hex()}>"


def parse_turn(written: str) -> tuple[str, str, int, int] | None:
    """Role, text and the span of the text as written; None unless ``written`` is exactly one turn.

    A control string that is not escaped can't be part of a text.
    """
    match = TURN.match(written)
    if not match or match.end() != len(written) or any(len(m[1]) % 2 == 0 for m in CONTROL.finditer(match[2])):
        return None
    name = match[1]
    role = bytes.fromhex(name[1:-1]).decode("utf-8", "surrogatepass") if name[0] == "<" else name.lower()
    return role, unescape(match[2]), *match.span(2)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The written turn and the span of its text: plain if it reads back as the source, else escaped."""
    for body in (text, escape(text)):
        written = f"{OPEN}{_role_name(role)}: {body}\n{CLOSE}\n"
        found = parse_turn(written)
        if found and found[:2] == (role, text):
            return written, *found[2:]
    raise ValueError("a turn can't be written so that it reads back as it was")


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles = batch.column(2).to_pylist()
        turns = [write_turn(role, text.as_py()) for role, text in zip(roles, batch.column(3), strict=True)]
        masks = [list(span) if role == TRAINED_ROLE else None for role, (_, *span) in zip(roles, turns, strict=True)]
        columns = [batch.column(0), batch.column(1), pa.array([t[0] for t in turns], pa.string()), pa.array(masks, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "turn", "written", "mask"])


def format_turns(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per turn: ``id`` of the conversation, ``turn``, ``written`` and its ``mask`` (start and end, or null)."""
    rows = turns.select(F.col(conversation_col).alias("id"), F.col(turn_col).alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(_write, f"id {kinds['id']}, turn {kinds['turn']}, written string, mask array<int>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: per conversation ``id``, ``n_turns``, ``turns_sha256``, ``loss_chars``, ``loss_sha256``, ``formatted_chars``.

    The digests cover role, newline, text, newline of every turn, and all text under the loss mask.
    """
    id_type = dict(formatted.dtypes)["id"]
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one, id_kind = None, None

        def rows(done: list) -> pa.RecordBatch:
            found = [(key, n, turns.hexdigest(), chars, loss.hexdigest(), size) for key, n, turns, chars, loss, size in done]
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_kind, *kinds], strict=True)], names=names)

        for batch in batches:
            id_kind, done = batch.column(0).type, []
            for key, written, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if open_one is None or open_one[0] != key:
                    done += [open_one] if open_one else []
                    open_one = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                written = written.as_py()
                role, text, *_ = parse_turn(written)
                trained = unescape(written[mask[0] : mask[1]]) if mask else ""
                open_one[1] += 1
                open_one[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                open_one[3] += len(trained)
                open_one[4].update(trained.encode("utf-8", "surrogatepass"))
                open_one[5] += len(written)
            yield rows(done)
        if open_one:
            yield rows([open_one])

    ordered = formatted.repartition("id").sortWithinPartitions("id", "turn", "written")
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("id", "written", "mask").mapInArrow(read, f"id {id_type}, {columns}")
