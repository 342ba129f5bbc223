"""Patterns against plain regular expressions, gradients against differences, held-out spans.

All addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from conftest import prose
from hypothesis import given, settings
from hypothesis import strategies as st

from plateflow.llm.personal_data import (KINDS, N_CLASSES, TAGS, Tagger, base_spans, classes, find_personal_data,
                                         labelled_windows, luhn, made_up_span)


def plain(text: str) -> list:
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text("a1.@-+ (4", max_size=60), st.lists(st.sampled_from(
    ["a@b.c", "@", ".", "4111 1111 1111 1111", "+1 (555) 010-9999", "1.2.3.4", "256.1.1.1", " ", "é", "0"])).map("".join)))
def test_patterns(text):
    assert base_spans(text) == plain(text)


def test_gradients():
    r = np.random.default_rng(0)
    x, y = r.integers(0, N_CLASSES, (6, 3)), r.integers(0, TAGS, (6, 3))
    tagger = Tagger(1)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    _, slopes = tagger.gradients(x, y)
    for name, slope in slopes.items():
        value, at = tagger.p[name], np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 0.01
        above = tagger.gradients(x, y)[0]
        value[at] -= 0.02
        below = tagger.gradients(x, y)[0]
        value[at] += 0.01
        assert (above - below) / 0.02 == pytest.approx(slope[at], rel=0.02, abs=1e-4)


def test_held_out_spans():
    tagger = Tagger()
    tagger.train(*labelled_windows([prose(i, 200) for i in range(50)]))
    r, right = random.Random(99), 0
    for i in range(200):
        kind = KINDS[i % 4]
        span, before = made_up_span(kind, r), prose(1000 + i, 40) + " "
        tags = tagger.tag(classes(f"{before}{span} {prose(2000 + i, 40)}"))
        inside = tags[len(before):len(before) + len(span)]
        right += (inside == KINDS.index(kind) + 1).mean() > 0.8 and (tags > 0).sum() <= len(span) + 3
    assert right >= 180


def test_odd_documents(spark, odd_documents, no_documents):
    got = {r.doc_id: r for r in find_personal_data(odd_documents).collect()}
    assert got[10].spans == "email:5:12,ip:15:22"
    assert all(r.spans == "" for i, r in got.items() if i != 10)
    assert find_personal_data(no_documents).count() == 0
