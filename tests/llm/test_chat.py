"""Chat formatting: exact round trips and masks, also for texts full of markers."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tierwise.llm import chat
from tierwise.llm.chat import ChatTemplate, assemble, conversation_digests, disassemble, format_conversations, read_ranks

TEMPLATE = ChatTemplate()
SCHEMA = "conv_id long, turn long, role string, text string, tokens int, part string"


@pytest.fixture(scope="module")
def encoding():
    return chat._encoding(read_ranks())


@pytest.mark.parametrize(
    "text", ["", "<turn>", "<<turn>", r"<\turn>", r"a <\\</turn> \<text>", "<", "\\", "é<text", " " * 300_000, "<\\" * 60_000, "x" * 250_001, "żółw\0\n"]
)
def test_texts_survive_escaping_and_encoding(encoding, text):
    escaped = TEMPLATE.escape(text)
    assert not any(m in escaped for m in TEMPLATE.markers)
    assert TEMPLATE.unescape(escaped) == text
    tokens, mask, _ = assemble([("user", text), ("assistant", text), (text, "ok")], TEMPLATE, encoding)
    turns = list(disassemble(tokens, mask, TEMPLATE, encoding))
    assert [t[:3] for t in turns] == [("user", text, ""), ("assistant", text, text), (text, "ok", "")]
    assert turns[0][3] == len(f"<turn>user<text>{escaped}</turn>")


def test_random_texts_of_markers_survive():
    draw = random.Random(2)
    pieces = ["<", "\\", "turn>", "text>", "/turn>", "/", ">", "a"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(12)))
        escaped = TEMPLATE.escape(text)
        assert TEMPLATE.unescape(escaped) == text
        assert not any(m in escaped for m in TEMPLATE.markers)


def test_mask_covers_learned_texts_only(encoding):
    tokens, mask, ends = assemble([("assistant", "a b"), ("assistant", ""), ("assistant", "c"), ("user", "d")], TEMPLATE, encoding)
    assert encoding.decode(tokens[mask].tolist()) == "a bc"
    assert tokens[ends - 1].tolist() == [encoding.n_vocab + 2] * 4


def test_template_needs_markers_that_can_be_told_apart():
    for markers in (("<a", "<a", "<b"), ("<a", "b", "<c"), ("<a<", "<b", "<c"), ("\\a", "\\b", "\\c"), ("", "", "")):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)


# Made-up conversations: repeated and equal turns, nulls everywhere, and one far longer than the rest.
TURNS = [(i, t, "assistant" if t % 2 else "user", f"text {i} {t} </turn>") for i in range(30) for t in range(i % 7 + 1)]
TURNS += [(3, 0, "user", "text 3 0 </turn>"), (4, None, None, "first"), (5, 2, "assistant", None), (None, 0, "assistant", "no id"), (None, 1, "user", "no id")]
TURNS += [(99, t // 2, "assistant", "word " * (t % 5)) for t in range(500)]


@pytest.mark.parametrize("long_turns,batch", [(10_000, "10000"), (10_000, "7"), (100, "40")])
def test_digests_equal_the_texts(spark, monkeypatch, long_turns, batch):
    monkeypatch.setattr(chat, "LONG_TURNS", long_turns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    frame = spark.createDataFrame([(*t, 0, "x") for t in TURNS], SCHEMA).repartition(4)
    formatted = format_conversations(frame, read_ranks())
    rows = formatted.groupBy("conv_id").count().where("count > 1").collect()
    assert [r.conv_id for r in rows] == ([99] if long_turns == 100 else [])
    got = {r.conv_id: r for r in conversation_digests(formatted, read_ranks()).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    conversations = defaultdict(list)
    for conv, turn, role, text in TURNS:
        conversations[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.loss_chars == sum(len(text) for _, role, text in turns if role == "assistant")
        assert row.formatted_chars == sum(len(role + TEMPLATE.escape(text)) + 19 for _, role, text in turns)
        if len({t for t, _, _ in turns}) == len(turns) or conv == 3:
            ordered = sorted(turns)
            assert row.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for _, role, text in ordered).encode()).hexdigest()
            assert row.loss_sha256 == sha256("".join(text for _, role, text in ordered if role == "assistant").encode()).hexdigest()


def test_no_conversations(spark):
    none = format_conversations(spark.createDataFrame([], SCHEMA), read_ranks())
    assert none.count() == 0
    assert conversation_digests(none, read_ranks()).count() == 0


def test_order_of_equal_turns_is_the_same_in_one_row_and_in_several(spark, monkeypatch):
    turns = spark.createDataFrame([(1, 0, "user", f"t{i % 50}") for i in range(300)], "conv_id long, turn long, role string, text string")
    once = conversation_digests(format_conversations(turns.repartition(2), read_ranks()), read_ranks()).first()
    monkeypatch.setattr(chat, "LONG_TURNS", 10)
    assert conversation_digests(format_conversations(turns.repartition(5), read_ranks()), read_ranks()).first() == once


def test_masks_are_lists_of_the_same_length(spark):
    row = format_conversations(spark.createDataFrame([(1, 0, "assistant", "hi you")], "conv_id int, turn int, role string, text string"), read_ranks()).first()
    assert len(row.tokens) == len(row.loss_mask) and np.sum(row.loss_mask) >= 1 and row.whole
