"""Counts agree with the tokenizer library itself."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plateflow.llm.token_counts import TokenCounter, count_tokens

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no vocabulary file")


def library_count(text: str) -> int:
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


if os.path.exists(PATH):
    LIBRARY = tokenizers.Tokenizer.from_file(PATH)
    COUNTER = TokenCounter(open(PATH, encoding="utf-8").read())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("ab't <|endoftext|>\n\r\t'sllre"), st.characters(exclude_categories=["Cs"]))))
def test_any_text(text):
    assert COUNTER.count(text) == library_count(text)


def test_odd_documents(odd_documents, no_documents):
    texts = [(r.doc_id, r.text or "") for r in odd_documents.collect()] 
    got = count_tokens(odd_documents, PATH, limit=10).collect()
    assert sorted(map(tuple, got)) == sorted(
        (i, len(t.encode()), n := library_count(t), n > 10) for i, t in texts)
    assert count_tokens(no_documents, PATH).count() == 0
