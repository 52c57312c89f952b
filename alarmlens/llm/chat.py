"""Format conversations for training, with a template that can be read back.

A conversation is a row of turns, each between marks that name its role:
``[INST] question [/INST]``, ``<s>answer</s>``, and ``[ROLE]name[/ROLE]text[/TURN]``
for every other role. A text may contain such marks itself. The formatted
conversation is therefore parsed again and compared with its source; texts that
conflict are escaped, by a backslash behind the mark's first character, until
both are identical. Parsing takes the backslash away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN = {"user": "[INST] ", "assistant": "<s>"}
CLOSE = {"user": " [/INST]", "assistant": "</s>"}
_MARK = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|/?ROLE\]|/TURN\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|/?ROLE\]|/TURN\])")

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Add a backslash to every mark, escaped ones included."""
    return _MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Take one backslash from every escaped mark."""
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Text of a conversation, and where its assistant texts stand (the loss mask)."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        start = OPEN.get(role, f"[ROLE]{role}[/ROLE]")
        if role == "assistant":
            mask.append((at + len(start), at + len(start) + len(text)))
        parts += [start, text, CLOSE.get(role, "[/TURN]")]
        at += sum(map(len, parts[-3:]))
    return "".join(parts), mask


def parse(formatted: str) -> list[Turn] | None:
    """Turns of a formatted conversation, or None if it breaks the grammar.

    The first closing mark ends a turn, so there is one reading at most.
    """
    turns, at = [], 0
    while at < len(formatted):
        role = next((r for r, mark in OPEN.items() if formatted.startswith(mark, at)), None)
        if role is not None:
            start, close = at + len(OPEN[role]), CLOSE[role]
        elif formatted.startswith("[ROLE]", at) and (end := formatted.find("[/ROLE]", at)) >= 0:
            role, start, close = unescape(formatted[at + len("[ROLE]") : end]), end + len("[/ROLE]"), "[/TURN]"
        else:
            return None
        end = formatted.find(close, start)
        if end < 0:
            return None
        turns.append((role, unescape(formatted[start:end])))
        at = end + len(close)
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted text and loss mask of turns; parsing the text gives the turns again."""
    written = turns
    while True:
        formatted, mask = render(written)
        read = parse(formatted)
        if read == turns:
            return formatted, mask
        # Escape the texts that came back changed, or every one if turns were lost.
        same = len(read or ()) == len(turns)
        again = [
            (escape(role) if role not in OPEN else role, escape(text)) if not same or read[k] != turns[k] else written[k]
            for k, (role, text) in enumerate(turns)
        ]
        if again == written:
            raise ValueError(f"conversation can't be read back: {formatted[:200]!r}")
        written = again


def format_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation with its formatted text and what is read back from it.

    Returns ``conv_id``, ``formatted``, ``mask`` (start and end of each assistant
    text in code points, as formatted), ``turns`` (role and text, read back) and
    ``learned`` (the texts under the mask, unescaped). Rows are ordered by turn,
    null last, then by role and text; repeated rows stay. A null text or role
    is empty. A conversation is one row of the result, so it has to fit a task.
    """
    turn = F.struct(
        F.col(turn_col).isNull().alias("last"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = rows.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    grouped = grouped.select("conv_id", "turns.role", "turns.text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                turns = list(zip(batch.column(1)[row].as_py(), batch.column(2)[row].as_py(), strict=True))
                formatted, mask = format_turns(turns)
                read = [{"role": role, "text": text} for role, text in parse(formatted)]
                learned = [unescape(formatted[a:b]) for a, b in mask]
                out.append((formatted, [{"start": a, "end": b} for a, b in mask], read, learned))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True) if out else [()] * 4, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", "formatted", "mask", "turns", "learned"])

    kinds = [
        pa.string(),
        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        pa.list_(pa.string()),
    ]
    schema = "formatted string, mask array<struct<start:int,end:int>>, turns array<struct<role:string,text:string>>, learned array<string>"
    return grouped.mapInArrow(run, f"conv_id {grouped.schema['conv_id'].dataType.simpleString()}, {schema}")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, for comparing runs without their texts."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("learned", "")
    return format_conversations(rows).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
