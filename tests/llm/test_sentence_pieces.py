"""Ids and texts agree with the SentencePiece library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plateflow.llm.sentence_pieces import PieceEncoder, decode_texts, encode_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no vocabulary file")

if os.path.exists(PATH):
    ENCODER = PieceEncoder(open(PATH, "rb").read())


def library_ids(text: str) -> list[int]:
    return ENCODER.library.encode(text, add_bos=True, add_eos=True)


def ids(text: str) -> list[int]:
    return np.frombuffer(ENCODER.encode(text), "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("abehinorst  ▁\n<s>/="), st.characters(exclude_categories=["Cs"]))))
def test_any_text(text):
    assert ids(text) == library_ids(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(3, 31_999), max_size=6))
def test_pieces_glued_together(pieces):
    text = "".join(ENCODER.library.id_to_piece(i) for i in pieces).replace("▁", " ")
    assert ids(text) == library_ids(text)


def test_long_runs_and_backtracking():
    for text in ("a" * 5000, "=-" * 4000, "ab" * 3000 + "b", " " * 999 + "x", "antidisestablishmentarianism" * 200):
        assert ids(text) == library_ids(text)


def test_odd_documents(odd_documents, no_documents):
    texts = sorted((r.doc_id, r.text or "") for r in odd_documents.collect())
    got = sorted(map(tuple, decode_texts(encode_texts(odd_documents, PATH), PATH).collect()))
    for (doc, text), (found, packed, decoded) in zip(texts, got, strict=True):
        assert doc == found and np.frombuffer(packed, "<u4").tolist() == library_ids(text)
        assert decoded == ENCODER.library.decode(library_ids(text))
    assert decode_texts(encode_texts(no_documents, PATH), PATH).count() == 0
