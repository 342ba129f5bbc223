"""Benchmark passages in documents, paraphrases included, by latent semantic retrieval.

Short passages of all documents are weighed by TF-IDF over hashed words. A randomised singular
value decomposition of that matrix, in one pass over the documents, gives a projection in which
passages on the same words lie close. Windows of every document are compared by cosine with
equally long pieces that cover each benchmark item. Candidates that hold enough of the item's
words in any order are then read word by word: the
longest common subsequence has to cover most of the item, and the item's answer, its last
sentence, has to be there as well.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.llm.arrays import sum_over_tasks
from plateflow.llm.words import Remembered
from plateflow.sources.tables import read_table

#: Hashed words in the decomposition, its dimensions, and the words of a passage.
TERMS, DIMENSIONS, PASSAGE = 1 << 13, 96, 32
#: Window lengths in words; an item is compared with windows of the longest that it holds.
WINDOWS = (8, 12, 16, 24, 32, 48, 64, 96, 128)
STEP = 4
#: Words that are embedded at a time.
SLAB = 1 << 15
#: Benchmark items of one search over the documents.
ITEMS = 20_000
SCHEMA = "doc_id long, item_id long, first_word int, cosine double, common double"


def _number(word: str) -> int:
    """A number from 1 for a word whatever its case and punctuation, 0 for punctuation alone.
    Symbols that stand alone, as in formulas, are words."""
    plain = word.casefold()
    if not plain.isalnum():
        plain = ("".join(filter(str.isalnum, plain))
                 or "".join(c for c in word if unicodedata.category(c)[0] == "S"))
    return 1 + xxhash.xxh3_64_intdigest(plain.encode()) % 0xFFFF if plain else 0


_NUMBERS = Remembered(_number)


def word_numbers(text: str) -> np.ndarray:
    """The numbers of all words of the text, without punctuation that stands alone."""
    numbers = _NUMBERS.array(text.split(), np.uint16)
    return numbers[numbers > 0]


#: Texts that are split at a time.
TEXTS = 1000


def all_numbers(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """The numbers of each text's words, 0 for punctuation alone. Each different word is numbered once
    for ``TEXTS`` texts, and plain ASCII words, the bulk, all together."""
    for at in range(0, len(texts), TEXTS):
        part = pc.utf8_trim_whitespace(texts.slice(at, TEXTS))
        split = pc.utf8_split_whitespace(part)
        words = split.flatten().dictionary_encode()
        plain = pc.ascii_trim(pc.ascii_lower(words.dictionary), string.punctuation)
        simple = pc.ascii_is_alnum(plain)
        numbers, chosen = np.zeros(len(plain), np.uint16), simple.to_numpy(zero_copy_only=False)
        listed = plain.filter(simple).to_numpy(zero_copy_only=False).tolist()
        numbers[chosen] = 1 + np.fromiter(map(xxhash.xxh3_64_intdigest, listed), np.uint64, len(listed)) % np.uint64(0xFFFF)
        others = words.dictionary.filter(pc.invert(simple)).to_numpy(zero_copy_only=False).tolist()
        numbers[~chosen] = _NUMBERS.array(others, np.uint16)
        numbers = numbers[words.indices.to_numpy()]
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        for start, end, size in zip([0, *ends], ends, pc.binary_length(part).to_pylist()):
            yield numbers[start:end] if size else numbers[:0]


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id, words, gaps``: two bytes for each word, which the later passes read instead of
    text, and before which of these words punctuation stands alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, gaps = [], []
            for numbers in all_numbers(batch.column("text")):
                alone = np.flatnonzero(numbers == 0)
                words.append(numbers[numbers > 0].tobytes())
                gaps.append((alone - np.arange(len(alone))).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.binary()), pa.array(gaps, pa.binary())],
                ["doc_id", "words", "gaps"])
    return docs.mapInArrow(run, "doc_id long, words binary, gaps binary")


def _slabs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """All words of the batch, the first word of each document, and the start of each slab."""
    texts = [np.frombuffer(w, np.uint16) for w in batch.column("words").to_pylist()]
    words = np.concatenate([*texts, np.zeros(0, np.uint16)])
    starts = np.cumsum([0, *map(len, texts)])
    for at in range(0, len(words), SLAB):
        yield words, starts, at


def _padded(terms: np.ndarray, step: int) -> np.ndarray:
    """Whole steps: the last word repeats as often as needed."""
    return np.pad(terms, (0, -len(terms) % step), "edge").astype(np.intp)


#: Rows of terms that are added up at a time, few enough to stay in a processor's cache.
ROWS = 256


def term_sums(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The sum of the vectors, one row of ``vectors`` for each term, of every row of ``terms``."""
    out = np.empty((len(terms), vectors.shape[1]), np.float32)
    for at in range(0, len(terms), ROWS):
        first, *others = terms[at:at + ROWS].T
        total = vectors.take(first, axis=0)
        for other in others:
            total += vectors.take(other, axis=0)
        out[at:at + ROWS] = total
    return out


def term_weights(numbered: DataFrame) -> np.ndarray:
    """Inverse document frequency of the hashed words, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        held = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for words in batch.column("words").to_pylist():
                seen = np.zeros(TERMS + 1, bool)
                seen[np.frombuffer(words, np.uint16) % TERMS] = True
                seen[TERMS] = True
                held += seen
        return held

    *held, total = sum_over_tasks(numbered, count, TERMS + 1)
    return np.log1p(total / np.maximum(held, 1)).astype(np.float32)


def projection(numbered: DataFrame, idf: np.ndarray, seed: int = 0) -> np.ndarray:
    """Word vectors, one column for each hashed word, from a randomised decomposition of the
    passage matrix A.

    One pass multiplies random vectors by A'A; the Nystrom formula turns the result into the
    leading right singular vectors. They are divided by their singular values, so that
    directions that all texts share do not drown the others.
    """
    trial = np.random.default_rng(seed).standard_normal((DIMENSIONS, TERMS)).astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((DIMENSIONS, TERMS))
        weighted = (trial * idf).T.copy()
        for batch in batches:
            for words, _, at in _slabs(batch):
                terms = _padded(words[at:at + SLAB] % TERMS, PASSAGE)
                y = term_sums(weighted, terms.reshape(-1, PASSAGE)).T.copy()
                # Passages count alike: the squared length of y estimates that of its row of A.
                y *= DIMENSIONS / np.maximum((y * y).sum(0), 1e-12)
                for row, own in zip(total, y):
                    row += np.bincount(terms, np.repeat(own, PASSAGE), TERMS)
        return (total * idf).reshape(-1)

    product = sum_over_tasks(numbered, multiply, TERMS * DIMENSIONS, "float32").reshape(DIMENSIONS, TERMS).T
    trial = trial.T
    product = product.astype(np.float64)
    shift = 1e-6 * (np.linalg.norm(product) + 1)
    core = trial.T @ product + shift * (trial.T @ trial)
    half = np.linalg.cholesky((core + core.T) / 2)
    vectors, values, _ = np.linalg.svd(np.linalg.solve(half, (product + shift * trial).T).T, full_matrices=False)
    return (vectors / np.maximum(values, 1e-3 * values[0]) * idf[:, None] * values[0]).astype(np.float32).T.copy()


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    at: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        at[word] = at.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if hit := at.get(word, 0) & row:
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _unit(x: np.ndarray) -> np.ndarray:
    """Columns of length 1."""
    return x / np.maximum(np.sqrt((x * x).sum(0)), 1e-12)


#: Words that are compared at a time with those of an item.
COMPARED = 1 << 18


@lru_cache(maxsize=ITEMS)
def _distinct(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different words of an item, sorted, and how often each occurs."""
    return np.unique(np.frombuffer(words, np.uint16), return_counts=True)


def may_hold(item: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray, least: float) -> np.ndarray:
    """Whether each range of ``words`` has the ``least`` share of the item's words, in any order:
    no range that has them in order is left out."""
    distinct, counts = _distinct(item.astype(np.uint16).tobytes())
    place = np.full(1 << 16, len(distinct), np.int32)
    place[distinct] = np.arange(len(distinct))
    span = int((high - low).max())
    rows = max(1, COMPARED // span)
    out = []
    for at in range(0, len(low), rows):
        index = low[at:at + rows, None] + np.arange(span)
        inside = index < high[at:at + rows, None]
        found = np.where(inside, place[words.take(index, mode="clip")], len(distinct))
        found += np.arange(len(found), dtype=np.int32)[:, None] * (len(distinct) + 1)
        held = np.bincount(found.ravel(), minlength=len(found) * (len(distinct) + 1)).reshape(len(found), -1)
        out.append(np.minimum(held[:, :-1], counts).sum(1) / len(item) >= least)
    return np.concatenate(out)


class Items:
    """Benchmark items with their words and answers, and the vectors of their pieces, by window
    length."""

    def __init__(self, rows: list[tuple[int, str]], vectors: np.ndarray):
        self.rows = vectors.T.copy()
        self.by_window: dict[int, tuple] = {}
        kept: dict[int, list] = {}
        for item_id, text in rows:
            words = word_numbers(text)
            if len(words) < WINDOWS[0]:
                continue
            sentences = [s for s in text.replace("\n", " ").split(". ") if s.strip()]
            window = max(w for w in WINDOWS if w <= len(words))
            kept.setdefault(window, []).append((item_id, words, set(word_numbers(sentences[-1]).tolist())))
        for window, items in kept.items():
            pieces = [(i, at) for i, (_, words, _) in enumerate(items) for at in _pieces(len(words), window)]
            embedded = np.stack([vectors[:, items[i][1][at:at + window] % TERMS].sum(1) for i, at in pieces], 1)
            self.by_window[window] = items, np.array(pieces), _unit(embedded).T.copy()

    def candidates(self, words: np.ndarray) -> Iterator[tuple[tuple, int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(item, window, first words, places in the item, cosines)`` of all windows close to
        a piece of an item."""
        terms = _padded(words % TERMS, STEP)
        total = np.zeros((DIMENSIONS, len(terms) // STEP + 1), np.float32)
        np.cumsum(term_sums(self.rows, terms.reshape(-1, STEP)).T, axis=1, out=total[:, 1:])
        for window, (items, pieces, vectors) in self.by_window.items():
            size = min(window // STEP, total.shape[1] - 1)
            step = max(1, window // 4 // STEP)
            last = total.shape[1] - 1 - size
            starts = np.append(np.arange(0, last + 1, step), last)  # the last window ends at the last word
            windows = np.concatenate([total[:, size::step] - total[:, :last + 1:step],
                                      total[:, -1:] - total[:, last:last + 1]], 1)
            product = vectors @ windows
            lengths = np.maximum(np.sqrt(np.einsum("ij,ij->j", windows, windows)), 1e-12)
            close = product >= (CLOSE_SHORT if window < 24 else CLOSE) * lengths
            piece, at = np.divmod(np.flatnonzero(close), len(starts))
            cosine = product[piece, at] / lengths[at]
            item, place = pieces[piece].T
            ends = [*(np.flatnonzero(np.diff(item)) + 1), len(item)] if len(item) else []
            for a, b in zip([0, *ends], ends):
                yield items[item[a]], window, starts[at[a:b]] * STEP, place[a:b], cosine[a:b]


def _pieces(length: int, window: int) -> list[int]:
    """First words of the pieces that cover an item, each overlapping the next by half."""
    return np.linspace(0, length - window, 1 - (window - length) // (window // 2)).round().astype(int).tolist()


#: Candidates are windows at least this close to a piece, below and from 24 words. Of copies that
#: keep 70 % of an item's words, the rest dropped or replaced, 99 % reach it at any length.
CLOSE_SHORT, CLOSE = 0.38, 0.5


def find_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = 0.7, answer: float = 0.5) -> DataFrame:
    """``doc_id, item_id, first_word, cosine, common``: each benchmark item in each document.

    Case and punctuation do not count. ``common`` is the share of the item's words that the document repeats in order within one
    and a half times the item's length, at least ``least``; ``answer`` is the least share of
    the words of its last sentence. An item of fewer than eight words is too short to tell that
    it was copied, and is in no document. Items are searched
    for in blocks of bounded number, so a large benchmark takes more passes, not more memory.
    """
    numbered = tables.keep_table(_numbered(tables.texts(docs)), "decontamination")
    context = docs.sparkSession.sparkContext
    vectors = projection(numbered, term_weights(numbered))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    blocks = -(-items.count() // ITEMS)

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = context.broadcast((block, vectors))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(*shared.value)
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                gaps = batch.column("gaps")
                best: dict[tuple[int, int], tuple] = {}
                for words, starts, at in _slabs(batch):
                    for (item_id, item, last), window, first, place, cosine in known.candidates(
                            words[at:at + SLAB + WINDOWS[-1]]):
                        middle = np.minimum(at + first + window // 2, len(words) - 1)
                        doc = np.searchsorted(starts, middle, "right") - 1
                        begin = at + first - place
                        low = np.maximum(starts[doc], begin - len(item) // 2)
                        high = np.minimum(starts[doc + 1], begin + len(item) + len(item) // 2)
                        for i in np.flatnonzero(may_hold(item, words, low, high, least)).tolist():
                            text = words[low[i]:high[i]]
                            common = common_words(item, text) / len(item)
                            if common >= least and len(last & set(text.tolist())) >= answer * len(last):
                                key = int(doc[i]), item_id
                                best[key] = max(best.get(key, (0,)), (common, float(cosine[i]), int(low[i] - starts[doc[i]])))
                places = [b[2] + int(np.searchsorted(np.frombuffer(gaps[d].as_py(), np.int32), b[2], "right"))
                          for (d, _), b in best.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[d] for d, _ in best], pa.int64()), pa.array([i for _, i in best], pa.int64()),
                     pa.array(places, pa.int32()), pa.array([b[1] for b in best.values()], pa.float64()),
                     pa.array([b[0] for b in best.values()], pa.float64())],
                    ["doc_id", "item_id", "first_word", "cosine", "common"])

        return numbered.mapInArrow(run, SCHEMA)

    found = search([]) if not blocks else None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = search([tuple(r) for r in rows])
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_benchmark(tables.documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
