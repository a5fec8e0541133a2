"""Chat formatting as a round trip. All conversations are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pumpsight.llm import chat_format
from pumpsight.llm.chat_format import (CONTROL_STRINGS, END, SAYS, TURN, digest_conversations, escape, format_conversations, read_turns,
                                       text_part, unescape)

PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
pieces_of_text = st.lists(st.sampled_from([*CONTROL_STRINGS, TURN, SAYS, END, "<|image 1|>", "\\", "<", "|", "[", "é\n", "ok"])).map("".join)


@settings(max_examples=500, deadline=None)
@given(pieces_of_text)
def test_texts_cannot_forge_marks(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL_STRINGS)
    assert read_turns(f"{TURN}{escape(text)}{SAYS}{escape(text)}{END}" * 2) == [(text, text)] * 2


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows():
    out = [(c, t, ("user", "assistant")[t % 2], f"turn {t} of {c} <|end|>\\ é") for c in range(20) for t in range(c % 5 + 1)]
    out += [(50, t, "assistant", "x" * 50) for t in range(40)]
    return [*out, out[3], (60, 1, None, "no role"), (60, 0, "assistant", None), (60, None, "user", "last"), (None, 0, "assistant", "no id"), (61, 0, "assistant", "")]


@pytest.mark.parametrize("piece_chars", [10**6, 100])
def test_conversations_come_back(spark, monkeypatch, piece_chars):
    monkeypatch.setattr(chat_format, "PIECE_CHARS", piece_chars)
    turns = spark.createDataFrame(rows(), "conv_id long, turn int, role string, text string").withColumn("piece", F.lit("clash"))
    formatted = format_conversations(turns.withColumn("parts", text_part(turns.text)))
    got = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    assert formatted.where("conv_id = 50").count() == (1 if piece_chars > 100 else 20)
    assert set(got) == {r[0] for r in rows()}
    for conv_id, r in got.items():
        said = sorted((x for x in rows() if x[0] == conv_id), key=lambda x: (x[1] is None, x[1] or 0, x[2] or "", x[3] or ""))
        loss = "".join(x[3] or "" for x in said if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_attachments_keep_their_order(spark):
    part = lambda kind, text=None, ref=None, w=None, h=None, s=None, p=None: (kind, text, ref, w, h, s, p)
    turns = [(1, 0, "user", [part("image", ref="a.png", w=56, h=29), part("text", "what is <|image 9|>?"), part("audio", ref="b.wav", s=1.5)]),
             (1, 1, "assistant", [part("text", "a cat"), part("document", ref="c.pdf", p=3), part("text", "see page 2")]), (2, 0, "user", None)]
    df = spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts {PARTS}")
    row, empty = format_conversations(df).orderBy("conv_id").collect()
    assert [tuple(a) for a in row.attachments] == [(1, "image", "a.png", 4), (2, "audio", "b.wav", 38), (3, "document", "c.pdf", 2400)]
    assert re.findall(r"<\|\w+ \d\|>", row.formatted) == ["<|image 1|>", "<|audio 2|>", "<|document 3|>"]
    assert read_turns(row.formatted) == [("user", "what is <|image 9|>?"), ("assistant", "a catsee page 2")]
    assert [row.formatted[s.start:s.stop] for s in row.loss] == ["a cat", "see page 2"]
    assert read_turns(empty.formatted) == [("user", "")]
    with pytest.raises(PythonException, match="unknown kind"):
        format_conversations(spark.createDataFrame([(1, 0, "user", [part("video")])], df.schema)).collect()


def test_no_conversations(spark):
    df = spark.createDataFrame([], f"conv_id long, turn int, role string, parts {PARTS}")
    assert digest_conversations(format_conversations(df)).collect() == []
