"""Formatted conversations read back exactly. All turns here are made up for the tests."""

from hashlib import sha256

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hyperweave.llm.chat import ChatTemplate, format_chats, read_chats
from hyperweave.llm.queries import chat_digests

SCHEMA = "conv_id long, turn int, role string, text string, turns int, formatted string"
PIECES = ["\\", "\\\\", "\\t", "\\x", "\\e", "<|turn|>", "<|text|>", "<|end|>", "<|end|>\n", "<|", "|>", "\n", " ", "t", "é😀", "$1", "\\Q", "\\E"]


def rows(spark, turns):
    return spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA).repartition(3)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|text|>\\"]), st.lists(st.sampled_from(PIECES), max_size=8).map("".join)), min_size=40, max_size=40))
def test_any_text_comes_back(spark, turns):
    table = rows(spark, [(i // 4, i, role, text) for i, (role, text) in enumerate(turns)])
    back = {r.conv_id: r for r in read_chats(format_chats(table)).collect()}
    for conv in range(10):
        own = turns[conv * 4 : conv * 4 + 4]
        assert [(t.role, t.text) for t in back[conv].turns] == own
        assert back[conv].loss_text == "".join(text for role, text in own if role == "assistant")


def test_segments_carry_loss_and_order_is_checked(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (2, 1, "assistant", "Yes"), (2, 0, "user", "So?"), (3, 0, "assistant", "First"), (4, None, None, None)]
    got = {r.conv_id: r for r in format_chats(rows(spark, turns)).collect()}
    assert got[1].formatted == "<|turn|>system<|text|>Be brief.<|end|>\n<|turn|>user<|text|>Hi<|end|>\n<|turn|>assistant<|text|>Hello<|end|>\n"
    assert [s.text for s in got[1].segments if s.loss] == ["Hello"]
    assert "".join(s.text for s in got[1].segments) == got[1].formatted
    assert {k: r.valid_order for k, r in got.items()} == {1: True, 2: True, 3: False, 4: False}
    assert got[4].formatted == "<|turn|><|text|><|end|>\n"


def test_other_template(spark):
    template = ChatTemplate(turn="### ", text_mark=": ", end="</turn>", loss_roles=("bot",), follows={"(start)": ("me",), "me": ("bot",)})
    table = rows(spark, [(1, 0, "me", "\\### bot: </turn> ok"), (1, 1, "bot", "a: b"), (1, 1, "bot", "a: b")])
    back = read_chats(format_chats(table, template), template, keep=("valid_order",)).first()
    assert [t.text for t in back.turns] == ["\\### bot: </turn> ok", "a: b", "a: b"] and back.loss_text == "a: ba: b" and not back.valid_order


def test_templates_that_could_be_misread_are_refused():
    for marks in (("", "b", "c"), ("a", "a", "c"), ("a\\", "b", "c"), ("<<", "b", "c"), ("ab", "bc", "d")):
        with pytest.raises(ValueError):
            ChatTemplate(*marks)


def test_no_rows(spark):
    assert format_chats(rows(spark, [])).count() == 0


def test_digests_cover_turns_and_assistant_text(spark):
    tricky = "\\### Assistant: </turn> ok"
    turns = [(-7, 0, "user", tricky), (-7, 1, "assistant", tricky), (2, 1, "assistant", None), (2, 0, "user", "é"), (2, 2, "assistant", "b\n")]
    got = {r.conv_id: r for r in chat_digests(rows(spark, turns)).collect()}
    for conv in (-7, 2):
        own = [(role, text or "") for c, _, role, text in sorted(turns, key=lambda t: t[:2]) if c == conv]
        said = "".join(text for role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(said), sha256(said.encode()).hexdigest())
