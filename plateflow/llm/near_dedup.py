"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is a weighted set of five-word shingles: how often each occurs, times a factor that
halves at most for shingles found in a large share of all documents. Improved consistent
weighted sampling draws from each set so that two sets give the same sample with probability
equal to their weighted Jaccard similarity. Samples are banded; documents that agree in a band
are candidates, and the exact weighted Jaccard similarity of their texts decides.

Groups are the connected components of all similar pairs, found without listing the pairs:

1. Documents of equal words count once.
2. In each band bucket every document is compared with one leader of the bucket, the most
   promising leader first; documents already in one group are not compared again.
3. Buckets that still hold several groups are compared across the groups, in blocks of bounded
   size: first within each block, which joins most groups of a large family, then every document
   outside a bucket's largest group with all others. Sketches choose the pairs, their texts decide
   in the same task, and a link leaves the task only if it joins two groups there. So links grow
   with the number of documents and not with that of similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.llm.arrays import sum_over_tasks
from plateflow.llm.components import components
from plateflow.llm.words import mixed, shingles, word_hashes

BANDS, ROWS = 12, 3
SAMPLES = BANDS * ROWS
#: Document counts are kept for this many hashed shingles.
BUCKETS = 1 << 20
#: Documents of a bucket that meet in one task.
BLOCK = 512
#: Pairs that agree in fewer samples than this share are not similar: four standard
#: deviations below the threshold of 0.8.
PROMISING = 0.53
#: Bytes of a sketch, and the same margin for the similarity it estimates, with rounded weights.
BINS = 512
SKETCHED = 0.71
#: The weight factor in each byte of a sketch: eight steps from 0.5 to 1; 0 for an empty bin.
FACTORS = np.where(np.arange(256) > 0, 0.5 + np.arange(256) % 8 / 14, 0).astype(np.float32)


def _bucket(items: np.ndarray) -> np.ndarray:
    return (items % np.uint64(BUCKETS)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The weight factor of each hashed shingle, from counts over all documents.

    Shingles in up to a twentieth of the documents weigh 1, more common ones down to 0.5. The
    counts travel as arrays of fixed length, so their size does not depend on the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        held = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                held[np.unique(_bucket(shingles(word_hashes(text.as_py()))))] += 1
                held[BUCKETS] += 1
        return held

    *held, total = sum_over_tasks(docs, count, BUCKETS + 1)
    return np.clip(np.log((total + 1) / np.maximum(held, 1)) / np.log(20), 0.5, 1.0).astype(np.float32)


def weighted_set(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, sorted, and their TF-IDF weights."""
    items, counts = np.unique(shingles(word_hashes(text)), return_counts=True)
    return items, counts * weights[_bucket(items)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity; two empty sets are equal."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    total = float(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 1.0


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Tables of draws: Gamma(2, 1), the logarithm of Gamma(2, 1), uniform; and a seed for
    each sample. A hash of shingle and sample number picks one entry of each."""
    r = np.random.default_rng(20)
    n = 1 << 16
    return (r.gamma(2, 1, n).astype(np.float32), np.log(r.gamma(2, 1, n)).astype(np.float32),
            r.random(n).astype(np.float32), r.integers(0, 1 << 63, SAMPLES, np.uint64)[:, None])


def weighted_samples(items: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One number for each sample; two sets agree in a sample with probability equal to their
    weighted Jaccard similarity."""
    gamma, log_gamma, uniform, seeds = _draws()
    low = np.uint64(0xFFFF)
    best, chosen = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    every = np.arange(SAMPLES)
    for start in range(0, len(items), 4096):  # in pieces that stay in the processor's cache
        part = items[start:start + 4096]
        h = mixed(part ^ seeds)
        r = gamma[h & low]
        beta = uniform[(h >> np.uint64(16)) & low]
        level = np.floor(np.log(weights[start:start + 4096]).astype(np.float32) / r + beta)
        value = log_gamma[(h >> np.uint64(32)) & low] - r * (level - beta + 1)
        at = value.argmin(1)
        value = value[every, at]
        better = value < best
        best[better] = value[better]
        sample = mixed(part[at] + level[every, at].astype(np.int64).astype(np.uint64))
        chosen[better] = sample[better]
    return chosen


def sketch(items: np.ndarray, heavy: np.ndarray, factors: np.ndarray) -> bytes:
    """One byte for the lowest shingle of each bin with its weight factor, 0 for an empty bin.

    A shingle that occurs several times counts as so many shingles. Short texts leave most
    shingles alone in their bins, so the estimate is nearly exact for them.
    """
    counts = np.rint(heavy / factors).astype(np.int64)
    if len(items) and counts.max() > 1:
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        items, factors = np.repeat(items, counts), np.repeat(factors, counts)
        items = np.where(nth > 0, mixed(items ^ mixed(nth.astype(np.uint64))), items)
        order = np.argsort(items)
        items, factors = items[order], factors[order]
    out = np.zeros(BINS, np.uint8)
    bins = (items // np.uint64((1 << 64) // BINS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # items are sorted, and so are their bins
    out[bins[first]] = 8 * (1 + items[first] % np.uint64(31)) + np.rint(14 * factors[first] - 7).astype(np.uint64)
    return out.tobytes()


def sketched_similarity(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimates of the weighted Jaccard similarity of one sketch to each of ``others``, 0 for
    those that cannot reach ``SKETCHED``."""
    equal = np.count_nonzero((others == x) & (x > 0), axis=1)
    used = np.count_nonzero(others | x, axis=1)
    near = np.zeros(len(others), np.float32)
    # Factors differ by 2 at most, which bounds the weighted similarity by the plain one.
    may = np.flatnonzero(equal * (2 - SKETCHED) >= SKETCHED * used * 0.999)
    a, b = FACTORS[x], FACTORS[others[may]]
    same = others[may] == x
    lower = np.where((a > 0) & (b > 0), np.minimum(a, b), np.maximum(a, b))
    common, total = (lower * same).sum(1), lower.sum(1)
    near[may] = common / np.maximum(total, 1e-6)
    return near


def _signatures(docs: DataFrame, weights) -> DataFrame:
    """``doc_id, words, keys, samples, sketch``; ``words`` is a hash of all words in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            words, keys, short, sketches = [], [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                words.append(xxhash.xxh3_128_digest(" ".join(text.split()).encode()))
                items, heavy = weighted_set(text, weights.value)
                samples = weighted_samples(items, heavy)
                sketches.append(sketch(items, heavy, weights.value[_bucket(items)]))
                key = band
                for i in range(ROWS):
                    key = mixed(key ^ samples[i::ROWS])
                keys.append(key.astype(np.int64))
                short.append(samples.astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(short, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "words", "keys", "samples", "sketch"])

    return docs.mapInArrow(run, "doc_id long, words binary, keys array<long>, samples binary, sketch binary")


def _agreement(a: str, b: str) -> str:
    """SQL for the number of equal four-byte samples of two binary columns."""
    return (f"size(filter(sequence(0, {SAMPLES - 1}), "
            f"i -> substring({a}, 4 * i + 1, 4) = substring({b}, 4 * i + 1, 4)))")


def _verified(pairs: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """The pairs ``u, v`` whose texts reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            keep = []
            for u, a, b in zip(batch.column("u").to_pylist(), batch.column("a"), batch.column("b")):
                if u != last:
                    last, held = u, weighted_set(a.as_py(), weights.value)
                keep.append(similarity(held, weighted_set(b.as_py(), weights.value)) >= threshold)
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("doc_id").alias("v"), F.col("text").alias("b")), "v")
            .join(texts.select(F.col("doc_id").alias("u"), F.col("text").alias("a")), "u")
            .select("u", "v", "a", "b").mapInArrow(run, "u long, v long"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Each document once for each of its buckets with several groups: ``key, i, j, doc_id, group,
    asks, apart`` with one block of the bucket in ``i``."""
    several = (members.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("a"), F.max("group").alias("b"))
               .where("a != b").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    yes = F.lit(True)
    return members.join(several, "key").select(
        "key", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("i"), F.lit(0).alias("j"),
        "doc_id", "group", yes.alias("asks"), yes.alias("apart"))


def _between_blocks(members: DataFrame) -> DataFrame:
    """The same columns so that every document outside the largest group of its bucket (``apart``)
    meets each other one: once as the one that ``asks``, in a block of such documents ``i``, and
    all of them to be asked, in a block of the bucket ``j``. Where one group holds nearly all,
    its documents are dealt once."""
    held = members.groupBy("key", "group").agg(F.count("*").alias("n"))
    several = (held.groupBy("key").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("group", F.struct("n", "group")).alias("largest"))
               .where("n > most").select("key", "largest", F.ceil(F.col("n") / BLOCK).cast("int").alias("all_blocks"),
                                         F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int").alias("apart_blocks")))
    rows = members.join(several, "key").withColumn("apart", F.col("group") != F.col("largest"))

    def own(blocks: str) -> F.Column:
        return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")

    def each(blocks: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    asked = rows.select("key", each("apart_blocks").alias("i"), own("all_blocks").alias("j"), "doc_id", "group",
                        F.lit(False).alias("asks"), "apart")
    return asked.unionByName(rows.where("apart").select(
        "key", own("apart_blocks").alias("i"), each("all_blocks").alias("j"), "doc_id", "group",
        F.lit(True).alias("asks"), "apart"))


def _joining_links(dealt: DataFrame, sketches: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Links ``u, v`` between similar documents of different groups, only as many in each block as
    join its groups. A pair that shares several buckets is compared in the first of them."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        key = rows.column("key")[0].as_py()
        # A copy of the groups, in which joined ones get one name.
        doc, group = rows.column("doc_id").to_numpy(), rows.column("group").to_numpy().copy()
        asks, apart = (np.array(rows.column(c).to_pylist(), bool) for c in ("asks", "apart"))
        keys = np.stack(rows.column("keys").to_numpy())
        bins = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
        one_side = bool(asks.all())
        sets = lru_cache(BLOCK)(lambda i: weighted_set(rows.column("text")[i].as_py(), weights.value))
        asked = np.arange(len(doc)) if one_side else np.flatnonzero(~asks)
        links = []
        for x in np.flatnonzero(asks).tolist():
            # Two documents that both ask meet twice; the smaller one's turn counts.
            y = asked[(group[asked] != group[x]) & (~apart[asked] | (doc[asked] > doc[x]))]
            if not len(y):
                continue
            near = sketched_similarity(bins[x], bins[y])
            may = (near >= SKETCHED) & (keys[x][(keys[y] == keys[x]).argmax(1)] == key)
            for other in y[may][np.argsort(-near[may], kind="stable")].tolist():
                if group[other] != group[x] and similarity(sets(x), sets(other)) >= threshold:
                    links.append((doc[x], doc[other]))
                    group[group == group[other]] = group[x]
        u, v = np.array(links, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            names = np.stack([held.column(c).to_numpy() for c in ("key", "i", "j")], 1)
            ends = np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1
            for a, b in zip([0, *ends], ends):
                yield compare(held.slice(a, b - a))
            held = held.slice(ends[-1] if len(ends) else 0)
        if held is not None and len(held):
            yield compare(held)

    return (dealt.join(sketches, "doc_id").join(texts, "doc_id").repartition("key", "i", "j")
            .sortWithinPartitions("key", "i", "j").mapInArrow(run, "u long, v long"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, group_id``: the group of near-duplicates of every document, named by its
    smallest ``doc_id``; a document without near-duplicates is a group of its own.

    Texts shorter than five words are compared as a whole; texts without words are equal.
    Rows that repeat a ``doc_id`` count as one document, with the text that sorts first, and
    rows without one are left out.
    """
    docs = tables.texts(docs).where("doc_id is not null")
    context = docs.sparkSession.sparkContext
    weights = context.broadcast(shingle_weights(docs))
    signed = tables.keep_table(_signatures(docs, weights), "near_dedup")
    same = signed.groupBy("words").agg(F.min("doc_id").alias("first"))
    same = tables.keep_table(same, "near_dedup")
    copies = tables.keep_table(signed.select("doc_id", "words").join(same, "words")
                               .groupBy("doc_id").agg(F.min("first").alias("first")), "near_dedup")
    own = tables.keep_table(signed.join(same.select(F.col("first").alias("doc_id"), "words"), ["doc_id", "words"])
                            .dropDuplicates(["doc_id"]), "near_dedup")

    members = own.select(F.explode("keys").alias("key"), "doc_id")
    # Buckets of similar documents tend to have the same leader, so each document meets few.
    leaders = (members.groupBy("key").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("u"),
                                          F.count("*").alias("n")).where("n > 1").drop("n"))
    members = tables.keep_table(members.join(leaders, "key"), "near_dedup")
    samples = own.select("doc_id", "samples")
    pairs = (members.where("doc_id != u").select("u", F.col("doc_id").alias("v")).distinct()
             .join(samples.select(F.col("doc_id").alias("u"), F.col("samples").alias("a")), "u")
             .join(samples.select(F.col("doc_id").alias("v"), F.col("samples").alias("b")), "v")
             .select("u", "v", F.expr(_agreement("a", "b")).alias("agree"))
             .where(F.col("agree") >= PROMISING * SAMPLES))
    pairs = tables.keep_table(pairs, "near_dedup")
    texts = tables.keep_table(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                              .dropDuplicates(["doc_id"]), "near_dedup")

    best = pairs.groupBy("v").agg(F.max_by("u", F.struct("agree", "u")).alias("u"))
    links = tables.keep_table(_verified(best, texts, weights, threshold), "near_dedup")

    def grouped(rows: DataFrame, column: str, groups: DataFrame, name: str) -> DataFrame:
        named = groups.select(F.col("node").alias(column), F.col("component").alias(name))
        return rows.join(named, column, "left").withColumn(name, F.coalesce(name, column))

    groups = components(links)
    apart = grouped(grouped(pairs.select("u", "v"), "u", groups, "a"), "v", groups, "b").where("a != b")
    links = links.unionByName(tables.keep_table(
        _verified(apart.select("u", "v"), texts, weights, threshold), "near_dedup"))

    sketches = own.select("doc_id", "keys", "sketch")
    for deal in (_in_blocks, _between_blocks):
        placed = tables.keep_table(grouped(members.select("key", "doc_id"), "doc_id", components(links), "group"), "near_dedup")
        links = links.unionByName(tables.keep_table(
            _joining_links(deal(placed), sketches, texts, weights, threshold), "near_dedup"))
    return (grouped(copies, "first", components(links), "group_id").select("doc_id", "group_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents."""
    return near_duplicates(tables.documents(spark, tables_dir))
