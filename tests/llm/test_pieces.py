"""Ids against the sentencepiece library, and the round trip back to the text."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from alarmlens.llm.pieces import PieceCodec, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "  two  spaces ", "tab\tline\n\r\nbreak \n x", "▁ ▁▁a▁b", "é ế ﬁ½ 😀𐍈",
    "<s> </s> <unk> <0x41>", "a\x00b", "​z y", "1234567890 __init__(self) == '}'", "thandererorthingeshation " * 400,
    "x" * 5000, " " * 300, "----------------------------------------=====", "中文字符 テスト кириллица",
]


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return PieceCodec(file.read())


def test_documents_encode_as_the_library_does(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in encode_texts(docs, MODEL).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        assert rows[k].ids == library.encode(text or "", add_eos=True), text
        assert rows[k].decoded == library.decode(rows[k].ids) == (text or "").replace("▁", " ")
    assert encode_texts(docs.limit(0), MODEL).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab the▁ing.,_\n\r\t(){}=-0159éß中😀\x00") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_any_text_encodes_as_the_library_does(codec, text):
    ids = codec.encode([text])
    assert [own.tolist() for own in ids] == [codec.library.encode(text, add_eos=True)]
    assert codec.decode(ids) == [text.replace("▁", " ")]


def test_texts_without_spaces_are_not_remembered(codec):
    """Each text is one word to the encoder; its memory stays as it is."""
    pick = random.Random(1)
    before = sum(map(len, codec._known))
    for _ in range(50):
        codec.encode(["".join(chr(pick.randrange(0x4E00, 0x9FA0)) for _ in range(5000))])
    assert sum(map(len, codec._known)) - before < 100
