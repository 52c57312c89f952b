"""Exact round trips of made-up conversations."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from alarmlens.llm.chat import conversation_digests, format_turns, parse, render, unescape

PIECES = ["</s>", "<s>", "[INST]", "[/INST]", " [/INST]", "[ROLE]", "[/ROLE]", "[/TURN]", "\\", "<", "[", "/s>", "a", " ", "\n", "é"]
texts = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
roles = st.sampled_from(["user", "assistant", "system", "", "[/ROLE]", "User"])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(roles, texts), max_size=5))
def test_any_conversation_reads_back(turns):
    formatted, mask = format_turns(turns)
    assert parse(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in mask] == [text for role, text in turns if role == "assistant"]


def test_plain_texts_stay_as_they_are():
    turns = [("user", "hi"), ("assistant", "C:\\dir [x]")]
    assert format_turns(turns)[0] == render(turns)[0] == "[INST] hi [/INST]<s>C:\\dir [x]</s>"


def test_digests_of_a_table(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", None), (1, 3, "assistant", "</s>é"), (None, None, None, None), (2, 0, "user", "x")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2, None}
    assert got[1].n_turns == 3
    assert got[1].turns_sha256 == hashlib.sha256("user\n\nassistant\nb\nassistant\n</s>é\n".encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (6, hashlib.sha256("b</s>é".encode()).hexdigest())
    assert (got[2].loss_chars, got[2].formatted_chars) == (0, len("[INST] x [/INST]"))
