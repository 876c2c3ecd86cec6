"""Dialogues as training texts, once from the view of every participant.

For each participant the whole dialogue is written with that speaker as the assistant and all others as
named users; masks mark the characters to learn from. A long conversation is cut into parts of
``PART_TURNS`` turns, so no task ever holds more than one part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number

PART_TURNS = 64
START, STOP = "<|im_start|>", "<|im_end|>"
_RESULT = pa.schema([
    ("conv_id", pa.int64()), ("speaker", pa.string()), ("part", pa.int64()), ("text", pa.string()),
    ("masks", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def render(turns: list[dict], speaker: str) -> tuple[str, list[dict]]:
    """The text of ``turns`` (``role``, ``text``) and the character spans that ``speaker`` says, end marks included."""
    parts, masks, at = [], [], 0
    for turn in turns:
        own = turn["role"] == speaker
        role = "assistant" if own else "system" if turn["role"] == "system" else f"user name={turn['role']}"
        # Marks inside a turn must not end it.
        head, body = f"{START}{role}\n", turn["text"].replace("<|", "< |") + STOP
        if own:
            masks.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), masks


def _render_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for row in batch.slice(at, 256).to_pylist():
                text, masks = render(row["turns"], row["speaker"])
                rows.append({"conv_id": row["conv_id"], "speaker": row["speaker"], "part": row["part"], "text": text, "masks": masks})
            yield pa.RecordBatch.from_pylist(rows, _RESULT)


def rotate(turns: DataFrame) -> DataFrame:
    """``(conv_id, speaker, part, text, masks)`` for every participant of every conversation.

    ``turns`` has ``(conv_id, turn, role, text)``. Everyone but ``system`` is a participant; a turn without a
    role belongs to ``unknown``, a null text is an empty turn. Turns that share a number follow by role and
    text, repeated turns stay. A conversation of system turns alone has no participant and gives no row.
    """
    # Line breaks and marks in a name would end its header.
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\s<>|]+", "_")
    rows = turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = global_row_number(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")], "number")
    first = rows.groupBy("conv_id").agg(F.min("number").alias("first"))
    known = F.col("rows.conv_id").eqNullSafe(F.col("firsts.conv_id"))
    rows = rows.alias("rows").join(first.alias("firsts"), known).select(
        "rows.*", F.expr(f"(number - first) div {PART_TURNS}").alias("part"))
    parts = rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("number", "role", "text"))).alias("turns"))
    speakers = rows.where("role <> 'system'").groupBy("conv_id", "role").agg(F.count(F.lit(1)).alias("said"))
    views = parts.alias("parts").join(speakers.alias("speakers"), F.col("parts.conv_id").eqNullSafe(F.col("speakers.conv_id")))
    return views.select(F.col("parts.conv_id").cast("bigint").alias("conv_id"), F.col("speakers.role").alias("speaker"), "part", "turns").mapInArrow(
        _render_all, "conv_id bigint, speaker string, part bigint, text string, masks array<struct<start:int,end:int>>")
