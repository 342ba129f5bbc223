"""Phrases against plain counting; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from plateflow.llm import phrases


def counted(docs: list[tuple], most: int, least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, most + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [40, phrases.SHARD])
def test_against_counting(spark, shard):
    r = random.Random(5)
    words = ["New", "york", "city", "a", "b c", "É", "é", "the", "x"]
    docs = [(" ".join(r.choice(["New York City", "a b. c", "the\tthe the", *words]) + r.choice(["", "", "", ",", "\n", "\x0b"])
                      for _ in range(r.randrange(60))), r.choice(["en", "en", "en", "de", None, "und", ""])) for _ in range(90)]
    docs += [(None, "en"), ("", None), ("...", "fr"), (" a ", "fr")]
    table = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    got = phrases.collocations(table, least=4, top=40, shard_words=shard)
    assert sorted(map(tuple, got.collect())) == counted(docs, 5, 4, 40)


def test_odd_documents(odd_documents, no_documents):
    docs = [(r.text, r.lang) for r in odd_documents.select("text", "lang").collect()]
    got = phrases.collocations(odd_documents, least=3)
    assert sorted(map(tuple, got.collect())) == counted(docs, 5, 3, 2000)
    assert phrases.collocations(no_documents).count() == 0
