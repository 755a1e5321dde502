"""Formatting conversations of typed content parts for training, and reading them back.

Each turn becomes one segment; a conversation is its segments in order of turn, so a long
conversation is never held in one row. A visitor turns parts into text: attachments become
placeholders in order, and their references and expanded token counts are recorded.
Control strings inside texts get a backslash, which reading back removes.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.runtime import ship_package

#: What opens and closes a turn of each role; other roles are named in their markers.
TURNS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
NAMED_TURN = ("<<role:{}>>", "<</role>>")
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: The first character of a control string, any backslashes after it, and the rest of it.
_CONTROL = re.compile(
    r"([<\[])(\\*)(?=s>|/s>|<SYS>>|</SYS>>|<role:|</role>>|INST\]|/INST\]|\|image\|>|\|audio\|>|\|document\|>)")
_ESCAPED = re.compile(_CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)"))
_OPENING = re.compile(r"<<SYS>>|\[INST\]|<s>|<<role:((?:[^>\\]|\\.)*)>>", re.S)
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass
class Flattener:
    """Visits the parts of a turn in order; the fields say what a placeholder expands to."""

    patch: int = 14  # pixels along a side of an image patch
    frames_per_second: int = 25
    tokens_per_page: int = 512
    pieces: list[str] = field(default_factory=list)
    open_text: str = ""
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.open_text += part.get("text") or ""  # escaped with the next text, as both could make a control string

    def visit_image(self, part: dict) -> None:
        sides = ((part.get(side) or self.patch) for side in ("width", "height"))
        across, down = (ceil(side / self.patch) for side in sides)
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil((part.get("seconds") or 0) * self.frames_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 1) * self.tokens_per_page)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"a content part has the unknown kind {part['kind']!r}")

    def _attach(self, part: dict, tokens: int) -> None:
        self.pieces += [escape(self.open_text), PLACEHOLDERS[part["kind"]]]
        self.open_text = ""
        self.attachments.append({"kind": part["kind"], "ref": part.get("ref"), "tokens": tokens})


def format_turn(role: str | None, parts: list[dict]) -> dict:
    """One turn's segment, the character span that the loss covers (assistant text), and attachments."""
    flat = Flattener()
    for part in parts or []:
        flat.visit(part)
    role = role or ""
    opening, closing = TURNS.get(role) or (
        NAMED_TURN[0].format(role.replace("\\", "\\\\").replace(">", "\\>")), NAMED_TURN[1])
    body = "".join(flat.pieces) + escape(flat.open_text)
    start, end = len(opening), len(opening) + len(body)
    return {"segment": opening + body + closing, "loss_start": start if role == "assistant" else end,
            "loss_end": end, "attachments": flat.attachments}


def read_turn(segment: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay in the text."""
    opening = _OPENING.match(segment)
    role = next((r for r, (mark, _) in TURNS.items() if mark == opening[0]), None)
    closing = TURNS[role][1] if role else NAMED_TURN[1]
    if role is None:
        role = re.sub(r"\\(.)", r"\1", opening[1], flags=re.S)
    return role, unescape(segment[opening.end() : len(segment) - len(closing)])


_TURN = pa.struct([
    ("segment", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()),
    ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
])


def formatted_turn(role: Column, parts: Column) -> Column:
    """``segment``, ``loss_start``, ``loss_end`` and ``attachments`` of a turn with an array of PART."""

    @F.arrow_udf("struct<segment:string,loss_start:bigint,loss_end:bigint,attachments:array<struct<kind:string,ref:string,tokens:bigint>>>")
    def formatted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for roles, turns in batches:
            yield pa.array([format_turn(r.as_py(), p.as_py()) for r, p in zip(roles, turns)], _TURN)

    return formatted(role, parts)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text or parts) with the formatted columns, one row per turn.

    A null text is empty, a null role is the role "". Without a ``parts`` column the text is
    the turn's only part.
    """
    ship_package(turns.sparkSession)
    if "parts" not in turns.columns:
        part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
        turns = turns.withColumn("parts", F.array(part))
    made = formatted_turn(F.col("role"), F.col("parts"))
    return turns.select("conv_id", "turn", "role", made.alias("made")).select("conv_id", "turn", "role", "made.*")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row of counts and digests per conversation.

    Turns are sorted within partitions and hashed as they stream past, so the length of a
    conversation costs no memory. Turns with equal numbers are ordered by their segments.
    """
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def row() -> dict:
            return {"conv_id": now, "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2],
                    "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}

        for batch in batches:
            done = []
            for conv, segment, start, end in zip(*(batch.column(c).to_pylist() for c in range(4))):
                if state is None or conv != now:
                    if state is not None:
                        done.append(row())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(segment)
                loss = unescape(segment[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(segment)
            if done:
                yield pa.RecordBatch.from_pylist(done, _DIGESTS)
        if state is not None:
            yield pa.RecordBatch.from_pylist([row()], _DIGESTS)

    ordered = formatted.select("conv_id", "segment", "loss_start", "loss_end", "turn").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "segment").mapInArrow(digests, schema)


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
