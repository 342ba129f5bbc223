"""Fixed phrases of a corpus: words that stand together far more often than chance would have it.

Texts are indexed in shards. A shard's words are numbered, and an index of the kind used for
compressed text search keeps the places of each phrase as one interval of sorted positions. The
word before each place (the Burrows-Wheeler transform) extends all intervals to the left at once;
a longer phrase is kept only if it also extends a kept phrase to the right. Counts of the shards
are summed.

Most phrases of a shard are rare in the whole corpus. A first pass sums the counts of words and
pairs by hash, and a bit map of fixed size marks the frequent ones; the second pass writes out only
phrases made of marked ones. Hashes that collide let rare phrases through, which their sums then
remove, so the result is exact at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.llm.words import mixed

#: Words of a shard; a longer text makes a larger one.
SHARD = 500_000
#: Bits of the map of frequent short phrases, and their greatest length.
BITS = 1 << 26
MARKED = 2
BREAK = b"."
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
COUNTS = "lang string, phrase string, n_words long, n long"


def split_words(text: str) -> list[bytes]:
    """The words in lower case (A to Z), with ``BREAK`` wherever a phrase cannot go on."""
    return text.encode().lower().translate(BREAKS).replace(BREAK, b" . ").split()


class Numbers(dict):
    """Numbers of one language's words; ``words`` lists those of all languages."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]]):
        super().__init__({BREAK: 0})
        self.lang, self.words = lang, words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append((self.lang, word))
        return number


class Shard:
    """Texts of any languages as one row of word numbers, 0 between phrases."""

    def __init__(self):
        self.words: list[tuple[str, bytes]] = [("", BREAK)]
        self.numbers: dict[str, Numbers] = {}
        self.parts, self.size = [np.zeros(1, np.int64)], 1

    def add(self, lang: str, text: str) -> None:
        words = split_words(text)
        numbers = self.numbers.setdefault(lang, Numbers(lang, self.words))
        self.parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64)]
        self.size += len(words) + 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word and its language, the same in every shard."""
        return np.array([xxhash.xxh3_64_intdigest(lang.encode() + b" " + word) for lang, word in self.words], np.uint64)


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Shard]:
    shard = Shard()
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            shard.add(lang.as_py(), text.as_py())
            if shard.size >= size:
                yield shard
                shard = Shard()
    yield shard


def intervals(ids: np.ndarray, most: int, frequent) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words up to ``most``: one place of every kept phrase, and its count.

    ``frequent(places, length)`` tells which phrases of up to ``MARKED`` words to keep.
    """
    places = np.flatnonzero(ids)
    places = places[frequent(places, 1)]
    order = np.argsort(ids[places], kind="stable")
    places, group = places[order], np.zeros(len(places), np.int64)
    for length in range(1, most + 1):
        if length > 1:
            kept = np.zeros(len(ids), bool)
            kept[places] = True
            before = places - 1
            go_on = kept[before]
            if length <= MARKED:
                go_on[go_on] = frequent(before[go_on], length)
            before, group = before[go_on], group[go_on]
            # Sorting by the word before keeps the order of what follows: all longer phrases that
            # begin with one word and go on alike become neighbours.
            order = np.argsort(ids[before], kind="stable")
            places, group = before[order], group[order]
        first = ids[places]
        new = np.ones(len(places), bool)
        new[1:] = (first[1:] != first[:-1]) | (group[1:] != group[:-1])
        starts = np.flatnonzero(new)
        yield places[starts], np.diff(starts, append=len(places))
        group = np.cumsum(new)


def _hashes(word_hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(places), np.uint64)
    for i in range(length):
        out = mixed(out ^ word_hashes[ids[places + i]])
    return out


def frequent_phrases(docs: DataFrame, least: int, shard_words: int) -> np.ndarray:
    """A bit map of ``BITS`` bits that marks the hashes of short phrases found ``least`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            ids, hashes = np.concatenate(shard.parts), shard.hashes()
            for length, (places, n) in enumerate(intervals(ids, MARKED, lambda p, _: np.ones(len(p), bool)), 1):
                found = _hashes(hashes, ids, places, length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n, pa.int64())], ["hash", "n"])

    marked = (docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= least).select(F.pmod("hash", F.lit(BITS)).alias("bit")))
    slots = (marked.groupBy(F.shiftright("bit", 6).alias("slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy()
    return out


def phrase_counts(docs: DataFrame, most: int = 5, least: int = 100, shard_words: int = SHARD) -> DataFrame:
    """``lang, phrase, n_words, n``: every phrase of up to ``most`` words found at least ``least``
    times in its language, and the empty phrase with the number of all words.

    A null text counts as empty and a null language as ``und``; repeated rows count each.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    marks = docs.sparkSession.sparkContext.broadcast(frequent_phrases(docs, least, shard_words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            ids, hashes, words = np.concatenate(shard.parts), shard.hashes(), shard.words

            def frequent(places: np.ndarray, length: int) -> np.ndarray:
                bit = (_hashes(hashes, ids, places, length) % np.uint64(BITS)).astype(np.int64)
                return marks.value[bit >> 6] >> (bit & 63) & 1 == 1

            numbers = np.bincount(ids, minlength=len(words))[1:]
            totals = {lang: 0 for lang in shard.numbers}
            for (lang, _), n in zip(words[1:], numbers.tolist()):
                totals[lang] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.string()), pa.array([""] * len(totals), pa.string()),
                 pa.array([0] * len(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())],
                ["lang", "phrase", "n_words", "n"])
            for length, (places, n) in enumerate(intervals(ids, most, frequent), 1):
                phrases = [b" ".join([words[i][1] for i in ids[p:p + length].tolist()]).decode() for p in places.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[i][0] for i in ids[places].tolist()], pa.string()), pa.array(phrases, pa.string()),
                     pa.array([length] * len(n), pa.int64()), pa.array(n, pa.int64())],
                    ["lang", "phrase", "n_words", "n"])

    return (docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("n_words") == 0)))


def collocations(docs: DataFrame, most: int = 5, least: int = 100, top: int = 2000, absorbed: int = 100,
                 shard_words: int = SHARD) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase found ``a`` times is cut where its two parts, found ``l`` and ``r`` times, meet most
    often by chance; the score is 1000 times ``a`` over the count expected among ``n`` words,
    rounded down. Phrases that mostly occur within a longer one (``absorbed`` percent of ``a``)
    are left out. Texts without any phrase so frequent give no rows.
    """
    counts = tables.keep_table(phrase_counts(docs, most, least, shard_words), "phrases")
    found = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))

    longer = found.where("n_words > 2").withColumn("phrase", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', int(n_words - 1))"), F.expr("substring_index(phrase, ' ', int(1 - n_words))"))))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = (found.join(longer, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))))

    cuts = (own.select("lang", "phrase", "a", "n_words", F.explode(F.expr("sequence(1, int(n_words - 1))")).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', int(k - n_words))")))
    parts = counts.where("n_words > 0")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(counts.where("n_words = 0").select("lang", "n"), "lang")
              # Products pass 64 bits.
              .withColumn("score", F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)))"
                                          " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = (F.desc("score"), F.desc("a"), "phrase")
    # The best of each part of a language first, so that no task sorts a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed phrases of all documents."""
    return collocations(tables.documents(spark, tables_dir))
