"""Format conversations for training on their assistant's turns.

A turn consists of typed parts: texts, images, audio clips and documents. A visitor walks over
them in order. Texts are written out; of everything else a numbered placeholder is written, and
its reference is recorded with the number of tokens that will take the placeholder's place.

``<|turn|>`` starts a turn with its role, ``<|says|>`` its parts, and ``<|end|>`` closes it. Roles
and texts can't forge these marks, nor other control strings: a backslash goes behind the first
character of each, and a backslash is doubled. ``read_turns`` gives the original back.

The loss mask lists the stretches of assistant text, in characters. Marks and placeholders stay
outside of it. A conversation longer than ``PIECE_CHARS`` continues in further pieces, cut
between turns, so no task holds more than a piece and a turn.

Null roles and texts count as empty, and turns without parts as well. Turns with a null number
come last in their conversation, and equal numbers stand by role and text; repeated rows are
repeated turns. Rows with a null ``conv_id`` form a conversation of their own.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that this or another common chat template gives a meaning.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
PIECE_CHARS = 50_000_000

ATTACHMENT = "struct<number:int,kind:string,ref:string,n_tokens:long>"
FORMATTED = f"conv_id long, piece int, formatted string, loss array<struct<start:long,stop:long>>, attachments array<{ATTACHMENT}>"

_START_OF_CONTROL = re.compile(r"\\|(?=" + "|".join(map(re.escape, CONTROL_STRINGS)) + ").", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document) \d+\|>")


def escape(text: str) -> str:
    return _START_OF_CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def text_part(text: Column) -> Column:
    """A turn that consists of one text."""
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), text)).cast(
        "array<struct<kind:string,text:string>>")


class PartVisitor:
    """Writes the parts of one conversation's turns.

    An image takes a token for each square of 28 pixels, audio 25 a second, a document 800 a page.
    """

    PATCH, PER_SECOND, PER_PAGE = 28, 25, 800

    def __init__(self):
        self.attached = 0
        self.start_piece()

    def start_piece(self) -> None:
        self.written, self.length, self.loss, self.attachments = [], 0, [], []

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def turn(self, role: str, parts: list[dict]) -> None:
        self.write(TURN + escape(role) + SAYS)
        for part in parts:
            visit = getattr(self, f"visit_{part['kind']}", None)
            if visit is None:
                raise ValueError(f"unknown kind of content: {part['kind']!r}")
            visit(part, role)
        self.write(END)

    def visit_text(self, part: dict, role: str) -> None:
        start = self.length
        self.write(escape(part["text"] or ""))
        if role == "assistant" and self.length > start:
            self.loss.append({"start": start, "stop": self.length})

    def visit_image(self, part: dict, role: str) -> None:
        self.attach(part, math.ceil((part["width"] or 0) / self.PATCH) * math.ceil((part["height"] or 0) / self.PATCH))

    def visit_audio(self, part: dict, role: str) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * self.PER_SECOND))

    def visit_document(self, part: dict, role: str) -> None:
        self.attach(part, (part["pages"] or 0) * self.PER_PAGE)

    def attach(self, part: dict, n_tokens: int) -> None:
        self.attached += 1
        self.write(f"<|{part['kind']} {self.attached}|>")
        self.attachments.append({"number": self.attached, "kind": part["kind"], "ref": part["ref"], "n_tokens": n_tokens})


def _rows(frames) -> Iterator:
    return (row for frame in frames for row in frame.itertuples(index=False))


def _frames(records: Iterator[dict]) -> Iterator[pd.DataFrame]:
    """Records in frames of up to 1000, or fewer where texts are long."""
    held, chars = [], 0
    for record in records:
        held.append(record)
        chars += len(record.get("formatted", ""))
        if len(held) == 1000 or chars > 4_000_000:
            yield pd.DataFrame(held).astype({"conv_id": "Int64"})
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held).astype({"conv_id": "Int64"})


def _key(conv_id) -> int | None:
    return None if pd.isna(conv_id) else int(conv_id)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, piece, formatted, loss, attachments`` from ``conv_id, turn, role, parts``.

    ``parts`` is an array of structs with ``kind``: ``text`` with ``text``; ``image`` with ``ref, width,
    height``; ``audio`` with ``ref, seconds``; ``document`` with ``ref, pages``. Fields that no part
    uses can be left out.
    """
    def write(frames):
        for conv_id, rows in groupby(_rows(frames), lambda r: _key(r.conv_id)):
            visitor, piece = PartVisitor(), 0
            for row in rows:
                if visitor.length > PIECE_CHARS:
                    yield result(conv_id, piece, visitor)
                    visitor.start_piece()
                    piece += 1
                visitor.turn(row.role, [] if row.parts is None else row.parts)
            yield result(conv_id, piece, visitor)

    def result(conv_id, piece, visitor) -> dict:
        return {"conv_id": conv_id, "piece": piece, "formatted": "".join(visitor.written), "loss": visitor.loss, "attachments": visitor.attachments}

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), "parts")
    return (ordered.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "parts")
            .select("conv_id", "role", "parts").mapInPandas(lambda frames: _frames(write(frames)), FORMATTED))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The role and text of each turn, without placeholders."""
    return [(unescape(role), unescape(_PLACEHOLDER.sub("", says))) for role, says in _TURN.findall(formatted)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its formatted pieces.

    ``n_turns`` and ``turns_sha256`` cover role and text of each turn, with a line feed behind both;
    ``loss_chars`` and ``loss_sha256`` the original text under the loss mask; ``formatted_chars`` counts
    the output, ``n_attachments`` and ``attachment_tokens`` what its placeholders stand for.
    """
    def read(frames):
        for conv_id, pieces in groupby(_rows(frames), lambda r: _key(r.conv_id)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_attachments", "attachment_tokens"), 0)
            for p in pieces:
                for role, text in read_turns(p.formatted):
                    turns.update(f"{role}\n{text}\n".encode())
                    n["n_turns"] += 1
                for span in p.loss:
                    text = unescape(p.formatted[span["start"]:span["stop"]])
                    loss.update(text.encode())
                    n["loss_chars"] += len(text)
                n["formatted_chars"] += len(p.formatted)
                n["n_attachments"] += len(p.attachments)
                n["attachment_tokens"] += sum(a["n_tokens"] for a in p.attachments)
            yield {"conv_id": conv_id, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest(), **n}

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInPandas(
        lambda frames: _frames(read(frames)), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
              "n_attachments long, attachment_tokens long"))
