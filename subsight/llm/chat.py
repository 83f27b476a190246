"""Format conversations for training, column by column.

Every turn becomes ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. Lengths, offsets and scatter indices
are computed for a whole batch of turns, and headers and contents are copied into one buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.shingles import utf8_parts

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Bytes copied with one index array; longer contents are copied as a slice.
SCATTER_BYTES = 1 << 20

PARTS_SCHEMA = (
    "conv_id long, part long, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"
)


def escape(column: pa.Array) -> pa.Array:
    """Put a backslash into every ``<|``, so that contents never hold a control string."""
    return pc.replace_substring_regex(column, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(column: pa.Array) -> pa.Array:
    """As ``escape``, and a role stays on one line."""
    doubled = pc.replace_substring(column, "\\", "\\\\")
    return escape(pc.replace_substring(doubled, "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy every row of a text column to its place in ``out``."""
    row, rows = 0, len(at)
    while row < rows:
        last = min(max(int(np.searchsorted(offsets, offsets[row] + SCATTER_BYTES, side="right")) - 1, row + 1), rows)
        begin, end = offsets[row], offsets[last]
        if last == row + 1:
            out[at[row] : at[row] + end - begin] = data[begin:end]
        else:
            shift = np.repeat(at[row:last] - offsets[row:last], np.diff(offsets[row : last + 1]))
            out[np.arange(begin, end) + shift] = data[begin:end]
        row = last


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The formatted bytes of consecutive turns, the offsets of the turns and of their contents."""
    role, role_at = utf8_parts(escape_role(roles.fill_null("")))
    text, text_at = utf8_parts(escape(texts.fill_null("")))
    fixed = [np.frombuffer(x.encode(), dtype=np.uint8) for x in (OPEN, "\n", CLOSE)]
    count = len(roles)
    lengths = np.empty((count, 5), dtype=np.int64)
    lengths[:, 0::2] = [len(x) for x in fixed]
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths).reshape(count, 5)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if count else 0, dtype=np.uint8)
    for segment, value in zip((0, 2, 4), fixed, strict=True):
        out[starts[:, segment, None] + np.arange(len(value))] = value
    _scatter(out, starts[:, 1], role, role_at)
    _scatter(out, starts[:, 3], text, text_at)
    return out, np.concatenate((starts[:, 0], ends[-1:, 4])), np.stack((starts[:, 3], ends[:, 3]), axis=1)


def _format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        out, turn_at, content = assemble(batch["role"], batch["text"])
        ids = batch["conv_id"]
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        values = ids.fill_null(0).to_numpy(zero_copy_only=False)
        changes = (values[1:] != values[:-1]) | (known[1:] != known[:-1])
        first = np.concatenate(([0], np.flatnonzero(changes) + 1, [batch.num_rows]))
        speaks = pc.equal(batch["role"], "assistant").fill_null(False).to_numpy(zero_copy_only=False)
        learned = content[speaks] - np.repeat(turn_at[first[:-1]], np.diff(first))[speaks][:, None]
        learned_at = np.concatenate(([0], np.cumsum(speaks)))[first].astype(np.int32)
        order = batch["_partition"][0].as_py() << 40
        yield pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array(first[:-1])),
                pa.array(order + part + np.arange(len(first) - 1)),
                pa.array(np.diff(first)),
                pa.LargeStringArray.from_buffers(
                    len(first) - 1, pa.py_buffer(turn_at[first]), pa.py_buffer(out)
                ).cast(pa.string()),
                pa.ListArray.from_arrays(pa.array(learned_at), pa.array(learned[:, 0])),
                pa.ListArray.from_arrays(pa.array(learned_at), pa.array(learned[:, 1])),
            ],
            names=["conv_id", "part", "n_turns", "formatted", "loss_starts", "loss_ends"],
        )
        part += len(first) - 1


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted training text of all conversations, with the byte ranges that carry loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``,
    ``n_turns``, ``formatted``, ``loss_starts`` and ``loss_ends``: byte offsets in ``formatted`` of
    each assistant text. Most conversations are one part; one that crosses a task or a batch comes
    in several, whose texts in the order of ``part`` make up the whole, so that a conversation of
    any length is never held at once.

    Turns are ordered by ``turn`` (null first), then role and text. A null role or text counts as
    empty; null ids are one conversation; repeated rows are turns of their own.
    """
    order = [F.col(c) for c in ("conv_id", "turn", "role", "text")]
    ordered = (
        turns.select(*order)
        .repartitionByRange("conv_id", "turn", "role")
        .sortWithinPartitions(*order)
        .withColumn("_partition", F.spark_partition_id().cast("long"))
    )
    return ordered.mapInArrow(_format_batches, PARTS_SCHEMA)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    for turn in formatted.split(OPEN)[1:]:
        role, _, text = turn.partition("\n")
        yield unescape_role(role), unescape(text[: -len(CLOSE)])
