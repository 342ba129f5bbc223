"""Document quality from overlapping rules that need no labels.

Simple rules each call a text good or bad, or abstain. None is right everywhere, but they
overlap: expectation-maximisation over the votes of all documents estimates how often each
rule votes what for good and for bad texts, and from that how likely each text is good. These
posteriors are the labels for a linear scorer over hashed word shapes, which judges every
document by its whole text and also where the rules abstain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.llm.words import Remembered

BAD, GOOD, ABSTAIN = 0, 1, 2
N_RULES = 10
DIMENSIONS = 1 << 14
#: A rule's limits are set so that it calls at most this share of good texts bad.
FALSE_ALARMS = 0.005
SCHEMA = "doc_id long, weak_label double, score double, keep boolean"
_RUN = re.compile(r"([^\w\s])\1")


def _word_kind(word: str) -> int:
    """Bits: 1 capitals only, 2 a doubled mark, 4 no letter or digit, 8 ends a sentence,
    16 an ordinary word with at most one mark; from 32 on, the number of marks."""
    bare = word.rstrip(".?!")
    marks = sum(not c.isalnum() for c in word)
    return ((len(word) > 1 and word.isupper()) + 2 * bool(_RUN.search(word)) + 4 * (marks == len(word))
            + 8 * (bare != word and bare[-1:].isalnum())
            + 16 * (marks <= 1 and marks < len(word) and word[1:] == word[1:].lower()) + 32 * marks)


def _word_shape(word: str) -> int:
    """A number for the word with its letters, digits and marks reduced to one of each run."""
    shape, last = 7, 0
    for c in word:
        kind = 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4 if c.isalpha() else 5 + ord(c)
        if kind != last:
            shape, last = (shape * 1_000_003 + kind) & 0x7FFFFFFF, kind
    return shape


class TextShape:
    """Rule votes and scorer features of a text, from one pass over its words."""

    def __init__(self) -> None:
        self.kinds, self.shapes = Remembered(_word_kind), Remembered(_word_shape)

    def votes(self, text: str) -> int:
        """The votes of all rules as one number in base 3."""
        words = text.split()
        n = len(words)
        if not n:
            return 0  # every rule calls a text without words bad
        kinds = self.kinds.array(words, np.int64)
        capitals, doubled, bare, ends, plain = (np.count_nonzero(kinds & bit) / n for bit in (1, 2, 4, 8, 16))
        marks = (kinds >> 5).sum() / n
        repeats = sum(map(str.__eq__, words[1:], words)) / n
        variety, pairs = len(set(words)) / n ** 0.5, len(set(zip(words, words[1:]))) / n

        def by(value: float, good: float, bad: float) -> int:
            return GOOD if value <= good else BAD if value >= bad else ABSTAIN

        votes = [by(capitals, 0.1, 0.5), by(doubled, 0.05, 0.2), by(bare, 0.05, 0.2), by(repeats, 0.05, 0.2),
                 by(-variety, -4, -3) if n >= 50 else ABSTAIN,
                 by(-ends, -0.03, 0) if n >= 50 else ABSTAIN,
                 by(abs(sum(map(len, words)) / n - 6.5), 3.5, 8), by(marks, 0.3, 0.45) if n >= 20 else ABSTAIN, by(-plain, -0.9, -0.75),
                 by(-pairs, -0.6, -0.3) if n >= 20 else ABSTAIN]
        return sum(v * 3 ** i for i, v in enumerate(votes))

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Hashed pairs of neighbouring word shapes, with their share of the text."""
        words = text.split()
        if not words:
            return np.zeros(1, np.int64), np.ones(1)
        shapes = self.shapes.array(words, np.int64)
        same = np.fromiter(map(str.__eq__, words, [None, *words[:-1]]), bool, len(words)) \
            if len(words) > 1 else np.zeros(1, bool)
        pairs = (shapes * 31 + np.concatenate(([0], shapes[:-1])) * 17 + same * 7919) % (DIMENSIONS - 1) + 1
        index, count = np.unique(pairs, return_counts=True)
        return index, count / len(words)


def estimate_rules(patterns: np.ndarray, counts: np.ndarray, steps: int = 200,
                   false_alarms: float = FALSE_ALARMS) -> tuple[np.ndarray, np.ndarray]:
    """EM for the rules' accuracies: ``share[class]`` and ``rates[rule, class, vote]``.

    An abstention says nothing: rules abstain from short texts, which are neither good nor bad.
    Kinds of bad text that few rules know would else pass for good ones that err, so the
    share of good texts that a rule may call bad is bounded.
    ``patterns`` holds the distinct vote combinations, so the cost does not depend on the
    number of documents. Each rule knows one kind of bad text, so the first guess calls a text
    bad if any rule does; that also names the classes.
    """
    good = np.where((patterns == BAD).any(1), 0.05, 0.95)
    posterior = np.stack([1 - good, good], 1)
    for _ in range(steps):
        weight = posterior * counts[:, None]
        share = (weight.sum(0) + 1) / (counts.sum() + 2)
        rates = np.stack([np.stack([weight[patterns[:, r] == v].sum(0) + 0.1 for v in (BAD, GOOD)], 1)
                          for r in range(patterns.shape[1])])
        rates /= rates.sum(2, keepdims=True)
        rates[:, GOOD, BAD] = np.minimum(rates[:, GOOD, BAD], false_alarms)
        rates[:, GOOD, GOOD] = 1 - rates[:, GOOD, BAD]
        rates = np.concatenate([rates, np.ones_like(rates[:, :, :1])], 2)
        posterior = posteriors(patterns, share, rates)
    return share, rates


def posteriors(patterns: np.ndarray, share: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Probability of bad and good for each vote combination."""
    log = np.log(share) + sum(np.log(rates[r][:, patterns[:, r]]).T for r in range(patterns.shape[1]))
    p = np.exp(log - log.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _fit_scorer(rows: list, steps: int = 150, rate: float = 0.5) -> np.ndarray:
    """Logistic regression on soft labels, by gradient steps scaled for each feature."""
    weights, seen = np.zeros(DIMENSIONS + 1), np.full(DIMENSIONS + 1, 1e-6)
    if not rows:
        return weights
    index = np.concatenate([np.frombuffer(r.pairs, np.int32) for r in rows])
    value = np.concatenate([np.frombuffer(r.shares, np.float32) for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r.pairs) // 4 for r in rows])
    label = np.array([r.label for r in rows])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(np.bincount(row, value * weights[index], len(rows)) + weights[-1])))
        slope = np.append(np.bincount(index, value * (p - label)[row], DIMENSIONS), (p - label).sum()) / len(rows)
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def score_quality(docs: DataFrame, max_rows: int = 20_000, threshold: float = 0.5, seed: int = 0) -> DataFrame:
    """``doc_id, weak_label, score, keep`` for each row of ``docs``.

    ``weak_label`` is the probability of a good text by the rules, ``score`` that by the
    scorer, ``keep`` whether it reaches ``threshold``. The rules are weighed by all documents;
    the scorer learns from at most ``max_rows`` of them. A text without words counts as bad.
    """
    docs = tables.texts(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = TextShape()
        for batch in batches:
            votes, n = np.unique([shape.votes(t.as_py()) for t in batch.column("text")], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.int64()), pa.array(n, pa.int64())], ["votes", "n"])

    # At most 3 ** N_RULES rows come back.
    found = docs.mapInArrow(count, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    every = np.arange(3 ** N_RULES)[:, None] // 3 ** np.arange(N_RULES) % 3
    held = np.array([r.votes for r in found], np.int64)
    label = posteriors(every, *estimate_rules(every[held], np.array([r.n for r in found], float)))[:, GOOD]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = TextShape()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            pairs = [shape.features(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([label[shape.votes(t)] for t in texts], pa.float64()),
                 pa.array([i.astype(np.int32).tobytes() for i, _ in pairs], pa.binary()),
                 pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary())],
                ["label", "pairs", "shares"])

    chosen = tables.bounded_sample(docs.select("doc_id"), max_rows, seed)
    weights = _fit_scorer(docs.join(chosen, "doc_id", "left_semi")
                          .mapInArrow(features, "label double, pairs binary, shares binary").collect())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = TextShape()
        for batch in batches:
            labels, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                index, value = shape.features(text)
                labels.append(label[shape.votes(text)])
                scores.append(1 / (1 + np.exp(-(weights[index] @ value + weights[-1]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(labels, pa.float64()), pa.array(scores, pa.float64()),
                 pa.array([bool(s >= threshold) for s in scores], pa.bool_())],
                ["doc_id", "weak_label", "score", "keep"])

    return docs.mapInArrow(score, SCHEMA)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents."""
    return score_quality(tables.documents(spark, tables_dir))
