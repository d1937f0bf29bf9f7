"""Chat conversations as training text, with typed content parts.

A turn is written as ``<|turn|>role<|text|>content<|end|>``.  A content part is
text, or an image, audio clip or document that leaves a placeholder such as
``<|image|>`` in its place; what it refers to and the tokens it expands to are
recorded in order.  Control strings inside texts get a backslash after their
first character, and one more if they have some already, so a text can neither
end its turn nor pose as another, and the original can be restored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat templates in wide use take as control marks: <| ... |>, <s>, </s>, [INST], [/INST].
_TAIL = r"(\||/?s>|/?INST\])"
_CONTROL = re.compile(r"([<\[])(\\*)" + _TAIL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _TAIL)
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

PART = "struct<type:string,text:string,ref:string,units:double>"
# Tokens per unit: an image counts patches, audio seconds, a document pages.
TOKENS_PER_UNIT = {"image": 1.0, "audio": 25.0, "document": 600.0}


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """Writes the parts of a conversation in order and notes loss spans and attachments."""

    def __init__(self, loss_roles: frozenset[str]):
        self.loss_roles = loss_roles
        self.pieces: list[str] = []
        self.length = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit_turn(self, turn: dict) -> None:
        role = turn["role"] or ""
        self.write(TURN + escape(role) + TEXT)
        parts = turn["parts"]
        for part in [{"type": "text", "text": turn["text"]}] if parts is None else parts:
            visit = self.visit_text if part["type"] == "text" else self.visit_attachment
            visit(part, role)
        self.write(END)

    def visit_text(self, part: dict, role: str) -> None:
        start = self.length
        self.write(escape(part["text"] or ""))
        if role in self.loss_roles and self.length > start:
            self.loss.append({"start": start, "end": self.length})

    def visit_attachment(self, part: dict, role: str) -> None:
        kind = part["type"]
        if kind not in TOKENS_PER_UNIT:
            raise ValueError(f"unknown content part: {kind}")
        tokens = max(1, math.ceil((part["units"] or 0) * TOKENS_PER_UNIT[kind]))
        self.attachments.append({"type": kind, "ref": part["ref"], "at": self.length, "tokens": tokens})
        self.write(f"<|{kind}|>")


def format_conversations(turns: DataFrame, loss_roles: frozenset[str] = frozenset({"assistant"})) -> DataFrame:
    """One training text per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A column ``parts`` (array of ``PART``), where present and not null, replaces
    the text of its row.  Returns ``conv_id``, ``formatted``, ``loss`` (spans in
    code points, only texts of ``loss_roles``) and ``attachments`` (type, ref,
    position of the placeholder, expanded tokens).

    Turns are ordered by ``turn`` (null first), ties by role and text; repeated
    rows are repeated turns.  A null text or role counts as empty; rows without
    a ``conv_id`` form one conversation.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conversation in batch.column("turns").to_pylist():
                visitor = PartVisitor(loss_roles)
                for turn in conversation:
                    visitor.visit_turn(turn)
                out.append({"formatted": "".join(visitor.pieces), "loss": visitor.loss, "attachments": visitor.attachments})
            made = pa.RecordBatch.from_pylist(out, schema=kinds)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *made.columns], names=["conv_id", *made.schema.names])

    kinds = pa.schema([
        ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("attachments", pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())]))),
    ])
    parts = F.col("parts") if "parts" in turns.columns else F.lit(None)
    turn = F.struct("turn", "role", "text", parts.cast(f"array<{PART}>").alias("parts"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(
        write, f"conv_id {kind}, formatted string, loss array<struct<start:long,end:long>>, "
        "attachments array<struct<type:string,ref:string,at:long,tokens:long>>",
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and original content of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Checksums of turns and loss texts, read back from formatted conversations."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                turns = parse_turns(r["formatted"])
                loss = "".join(unescape(r["formatted"][s["start"] : s["end"]]) for s in r["loss"])
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((r["conv_id"], len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(r["formatted"])))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(digest, schema)
