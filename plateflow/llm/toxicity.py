"""Toxic passages: maximum-scoring segments over word log-odds.

Words get log-odds of standing in toxic rather than clean text, smoothed by a Dirichlet prior
that is centred on the odds of the word's stem, and the stem's on those of a shorter stem, so
unseen forms of a known word count too. Less a constant for every word, the scores of clean
text drift downwards, and a passage that scores above zero stands out. One linear scan finds
all maximal such passages of a text.

The best score of a clean text follows an extreme-value distribution that depends on the
text's length. Its parameters come from clean labelled documents that the log-odds have not
seen; a passage counts by how far it exceeds what its text's length explains, and a logistic
curve turns the sum into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.llm.words import Remembered
from plateflow.sources.tables import read_table

STEMS = (4, 5, 7)
SCORE_SCHEMA = ("doc_id long, score double, predicted int, "
                "passages array<struct<first_word: int, last_word: int, score: double>>")
MARKS = ".,;:!?\"'()[]{}<>*#%$&|-_"


def word_features(word: str) -> list[str]:
    """The stems of a word from short to long, then the word itself."""
    word = word.strip(MARKS).lower()
    return [f"{word[:n]}*" for n in STEMS if len(word) > n] + [word] if word else []


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` in one left-to-right scan.

    Each segment keeps the running sum before it (``low``) and at its end (``high``). A new
    positive score joins back to the nearest segment that starts lower, if it ends higher than
    that one; links to that segment keep the scan linear.
    """
    at = np.flatnonzero(scores > 0)
    if not len(at):
        return []
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    found: list[tuple[int, int, float, float, int]] = []  # first, last, low, high, nearest lower
    for i in at.tolist():
        first, last, low, high = i, i, float(total[i]), float(total[i + 1])
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
            j = len(found) - 1
        found.append((first, last, low, high, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Log-odds by feature, and the calibration of segment scores."""

    odds: dict[str, float]
    cost: float
    decay: float = 1.0      # of the extreme-value distribution
    rate: float = 1.0       # chance segments for each word of clean text
    offset: float = 0.0     # of the logistic curve
    slope: float = 1.0

    def word_score(self, word: str) -> float:
        known = [self.odds[f] for f in word_features(word) if f in self.odds]
        return (known[-1] if known else 0.0) - self.cost

    def passages(self, text: str, scores: Remembered) -> tuple[int, list[tuple[int, int, float]]]:
        words = text.split()
        return len(words), segments(scores.array(words, np.float64))

    def evidence(self, n_words: int, found: list[tuple[int, int, float]]) -> float:
        """Sum over the passages of how far each exceeds chance in a text of this length."""
        chance = math.log1p(self.rate * n_words)
        return sum(max(0.0, self.decay * s - chance) for _, _, s in found)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.offset + self.slope * evidence))))


def _odds(counts: dict[str, tuple[int, int]], words: tuple[int, int], prior: float) -> dict[str, float]:
    """Log-odds of each feature. Clean counts are scaled to the amount of toxic text."""
    scale = words[0] / max(1, words[1])
    share: dict[str, float] = {}
    for feature in sorted(counts, key=lambda f: (not f.endswith("*"), len(f))):
        word = feature.removesuffix("*")
        parent = next((share[p] for n in reversed(STEMS) if n < len(word) and (p := f"{word[:n]}*") in share), 0.5)
        toxic, clean = counts[feature]
        share[feature] = (toxic + prior * parent) / (toxic + clean * scale + prior)
    return {f: math.log(p / (1 - p)) for f, p in share.items()}


def _count_features(sample: DataFrame, least: int) -> tuple[dict, tuple[int, int]]:
    """How many toxic and clean documents of the sample hold each feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Remembered(word_features)
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                held = {f for w in set(text.split()) for f in features[w]}
                counts[not toxic].update(held)
                counts[not toxic][""] += len(held)
            names = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
                ["feature", "toxic", "clean"])

    rows = (sample.select("text", "toxic").mapInArrow(run, "feature string, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") >= least) | (F.col("feature") == "")).collect())
    counts = {r.feature: (r.toxic, r.clean) for r in rows}
    return counts, counts.pop("", (0, 0))


def _calibrate(model: ToxicityModel, texts: DataFrame) -> None:
    """Fit the extreme-value distribution to the clean texts, the logistic curve to all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Remembered(model.word_score)
        for batch in batches:
            found = [model.passages(t, scores) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for _, _, s in f] for _, f in found], pa.list_(pa.float64()))],
                ["toxic", "n", "scores"])

    rows = texts.select("text", "toxic").mapInArrow(run, "toxic int, n long, scores array<double>").collect()
    clean = [(r.n, max(r.scores, default=0.0)) for r in rows if not r.toxic and r.n]
    if clean:
        best = np.array([s for _, s in clean])
        # Method of moments for the spread; the rate then makes the expected number of chance
        # segments agree. One pretended score of 1 keeps the spread above zero.
        spread = math.sqrt((best.var() * len(best) + 1) / (len(best) + 1))
        model.decay = math.pi / (math.sqrt(6) * max(spread, 0.25))
        model.rate = len(clean) / sum(n * math.exp(-model.decay * s) for n, s in clean)
    x = np.array([model.evidence(r.n, [(0, 0, s) for s in r.scores]) for r in rows])
    y = np.array([float(r.toxic) for r in rows])
    # One pretended document of each label at the ends keeps a perfect split finite.
    x, y = np.concatenate((x, [0.0, 0.0, 10.0, 10.0])), np.concatenate((y, [0.0, 1.0, 1.0, 0.0]))
    a = b = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        w = p * (1 - p) + 1e-6
        h = np.array([[w.sum() + 1e-3, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 1e-3]])
        step = np.linalg.solve(h, [(y - p).sum() - 1e-3 * a, ((y - p) * x).sum() - 1e-3 * b])
        a, b = a + np.clip(step[0], -1, 1), b + np.clip(step[1], -1, 1)
    model.offset, model.slope = float(a), float(max(b, 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, least: int = 2,
                 prior: float = 1.0, cost: float = 1.0, seed: int = 0) -> ToxicityModel:
    """Learn from labelled documents (``labels``: ``doc_id, toxic``; null labels are ignored).

    At most ``max_rows`` labelled documents are used, which bounds what is broadcast and
    gathered here; two thirds give the log-odds, the others the calibration. Features found in
    fewer than ``least`` toxic documents count as unknown.
    """
    labelled = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = tables.bounded_sample(labelled, max_rows, seed)
    sample = tables.keep_table(tables.texts(docs).join(chosen, "doc_id"), "toxicity")
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(3))
    counts, words = _count_features(sample.where(part > 0), least)
    model = ToxicityModel(_odds(counts, words, prior), cost)
    _calibrate(model, sample.where(part == 0))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted, passages`` for each row of ``docs``.

    ``score`` is the probability that the text is toxic, ``predicted`` 1 from ``threshold``
    on. ``passages`` lists the segments that exceed chance, by word position. A text without
    words has none and scores as a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = Remembered(model.word_score)
        for batch in batches:
            results, passages = [], []
            for text in batch.column("text"):
                n, found = model.passages(text.as_py(), scores)
                results.append(model.probability(model.evidence(n, found)))
                passages.append([{"first_word": a, "last_word": b, "score": s} for a, b, s in found
                                 if model.evidence(n, [(a, b, s)]) > 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(results, pa.float64()),
                 pa.array([int(r >= threshold) for r in results], pa.int32()),
                 pa.array(passages, pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()),
                                                        ("score", pa.float64())])))],
                ["doc_id", "score", "predicted", "passages"])

    return tables.texts(docs).mapInArrow(run, SCORE_SCHEMA)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns. Each task
    filters its own rows, so texts are not shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = Remembered(model.word_score)
        for batch in batches:
            evidence = [model.evidence(*model.passages(t.as_py() or "", scores)) for t in batch.column("text")]
            yield batch.filter(pa.array([model.probability(e) < threshold for e in evidence], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model learnt from the labels that are not held out."""
    docs = tables.documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passages")
