"""Mixing document sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document of a source whose target is ``r``
times its size is taken ``floor(r)`` times, and once more with probability ``r - floor(r)``.
Drawing these extra copies independently would miss the target by chance, so they are drawn
dependently: two documents with fractional probabilities exchange expected words until one of
them is certainly in or certainly out, and the other goes on to meet the next document. The
expected number of words never changes, so only the last document of a source is left to round.

That last document must be a short one, or its rounding misses the target by half its length.
Documents are therefore rounded in strata of like size, the longest first, and what the last
document of a stratum adds or lacks is shared among all shorter documents of its source, whose
ratio changes a little. A source ends as near to its target as its shortest documents allow.

Documents meet in blocks of bounded size. Each block leaves one undecided document, and these
meet again one level up, so the rounding is a reduction tree over blocks of one source: a hot
source only has more blocks. All random draws are hashes of document ids and a seed, so a
rerun, or a task run again after a lost executor, takes the same documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256
UNIT = "struct<draw: bigint, doc_id: bigint, size: bigint, p: double>"
# What every undecided document carries about its source and stratum.
PLAN = ["source", "source_size", "target", "n_docs", "shorter", "ratio", "whole"]


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   most: float = 3.0) -> DataFrame:
    """Target words of each source: ``source, source_size, n_docs, target``.

    Sources in code point order (null last) weigh ``weights``, repeating, and share the size
    of the whole corpus. A target stops at ``most`` times its source's size, and the excess is
    shared again by weight among the others. That is a common water level: a source holds the
    smaller of its cap and level times weight. A source is capped if filling every source up
    to the level at which it caps takes no more than there is to share.

    The windows run over one row for each source, not over documents.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count("*").alias("n_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, 0)
    rank = (F.row_number().over(order) - 1) % len(weights)
    ranked = (per_source
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (rank + 1).cast("int")))
              .withColumn("cap", most * F.col("source_size"))
              .withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("all_weight", F.sum("weight").over(everything)))
    filled = (F.sum("cap").over(by_level)
              + F.col("full_at") * (F.col("all_weight") - F.sum("weight").over(by_level)))
    capped = ranked.withColumn("capped", filled <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    return capped.select(
        "source", "source_size", "n_docs",
        F.when(F.col("capped"), F.col("cap"))
        .otherwise(F.least("cap", F.try_divide(left, open_weight) * F.col("weight"))).alias("target"))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """One pivotal step: ``state.open`` meets ``other``; one of them is decided.

    ``up`` and ``down`` are the words that can move to and from the open document before one
    of the two probabilities reaches 0 or 1; each direction is drawn in proportion to the
    other's room, which keeps both expectations.
    """
    a, b = state["open"], other
    up = F.least(a["size"] * (1 - a["p"]), b["size"] * b["p"])
    down = F.least(a["size"] * a["p"], b["size"] * (1 - b["p"]))
    u = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], a["draw"], b["draw"], F.lit(seed)),
               F.lit(1 << 52)) / float(1 << 52)

    def result(done: Column, taken: bool, left: Column, p: Column) -> Column:
        decided = F.struct(done["doc_id"].alias("doc_id"), done["size"].alias("size"),
                           F.lit(int(taken)).alias("extra"))
        still = F.struct(left["draw"].alias("draw"), left["doc_id"].alias("doc_id"),
                         left["size"].alias("size"),
                         F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)).alias("p"))
        return F.struct(F.concat(state["done"], F.array(decided)).alias("done"), still.alias("open"))

    moves_up = (F.when(a["size"] * (1 - a["p"]) <= b["size"] * b["p"],
                       result(a, True, b, b["p"] - a["size"] * (1 - a["p"]) / b["size"]))
                .otherwise(result(b, False, a, a["p"] + b["size"] * b["p"] / a["size"])))
    moves_down = (F.when(a["size"] * a["p"] <= b["size"] * (1 - b["p"]),
                         result(a, False, b, b["p"] + a["size"] * a["p"] / b["size"]))
                  .otherwise(result(b, True, a, a["p"] - b["size"] * (1 - b["p"]) / a["size"])))
    return F.when(u * (up + down) < down, moves_up).otherwise(moves_down)


def _round_blocks(units: DataFrame, blocks: Column, seed: int) -> DataFrame:
    """Settle each block of a stratum's documents but for one: the plan's columns, ``done, open``."""
    start = F.struct(
        F.expr("cast(array() as array<struct<doc_id: bigint, size: bigint, extra: int>>)").alias("done"),
        F.element_at("units", 1).alias("open"))
    settled = F.aggregate(F.slice("units", 2, F.size("units")), start,
                          lambda state, other: _meet(state, other, seed))
    return (units
            .groupBy(*PLAN, F.pmod(F.xxhash64("unit.doc_id", "unit.draw", F.lit(seed)), blocks).alias("block"))
            .agg(F.array_sort(F.collect_list("unit")).alias("units"))
            .select(*PLAN, settled.alias("settled"))
            .select(*PLAN, "settled.done", "settled.open"))


def _with_ratio(strata: DataFrame, ratios: DataFrame) -> DataFrame:
    """Strata with the ratio of their source, its ``whole`` copies and the probability ``p`` of one more."""
    ratio = F.col("ratio")
    # A ratio that is whole but for rounding errors leaves nothing to draw.
    whole = F.when(F.abs(ratio - F.round(ratio)) < 1e-9, F.round(ratio)).otherwise(F.floor(ratio)).cast("int")
    same = F.col("s.source").eqNullSafe(F.col("r.source")) & (F.col("s.stratum") == F.col("r.stratum"))
    return (strata.alias("s").join(ratios.alias("r"), same)
            .select("s.*", "ratio", whole.alias("whole"), F.greatest(F.lit(0.0), ratio - whole).alias("p")))


def _strata(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents of each source and stratum, and the words in the source's shorter strata."""
    below = (Window.partitionBy("source").orderBy("stratum")
             .rowsBetween(Window.unboundedPreceding, -1))
    counted = (sized.where("size > 0").groupBy("source", "stratum")
               .agg(F.count("*").alias("n_docs"), F.sum("size").alias("words"))
               .withColumn("shorter", F.coalesce(F.sum("words").over(below), F.lit(0))))
    return (counted.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
            .select("c.source", "stratum", "c.n_docs", "shorter", "source_size", "target"))


def _decide_last(last: DataFrame, most: float, seed: int) -> DataFrame:
    """Round the one open document of each stratum: adds ``extra`` and the next ``ratio``.

    It is drawn by its probability where the shorter documents can make up for either outcome,
    and rounded to the nearer end where they cannot.
    """
    size, p, room = F.col("open.size"), F.col("open.p"), F.col("shorter")
    wanted = F.col("ratio") * room
    either = (wanted >= (1 - p) * size) & (wanted + p * size <= most * room)
    u = F.pmod(F.xxhash64("open.doc_id", "open.draw", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    extra = F.when(either, u < p).otherwise(p >= 0.5).cast("int")
    left = F.try_divide(wanted + (p - F.col("extra")) * size, room)
    return last.withColumn("extra", extra).withColumn(
        "next_ratio", F.greatest(F.lit(0.0), F.least(F.lit(float(most)), left)))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0,
        seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target,
    copies, taken``, one row for each row of ``docs``.

    ``size`` counts the words of the text (null and empty texts: 0, never taken);
    ``taken`` is ``copies * size``. Null sources form a source of their own.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    # Sizes of one stratum differ by less than a factor of eight. Sorted by it, the pages of the
    # written table that a stratum does not need are skipped.
    sized = tables.keep_table(
        docs.select("doc_id", "source", words.alias("size"))
        .withColumn("stratum", F.ceil(F.length(F.bin("size")) / 3).cast("int"))
        .sortWithinPartitions("stratum"), "mixing")
    targets = tables.keep_table(source_targets(sized, weights, most), "mixing")
    strata = tables.keep_table(_strata(sized, targets), "mixing")
    ratios = targets.select("source", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("ratio"))

    columns = ["doc_id", "source", "size", "source_size", "target"]
    result = (sized.where("size = 0").alias("d")
              .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("d.doc_id", "d.source", "d.size", "t.source_size", "t.target", F.lit(0).alias("copies")))
    # One row for each stratum: at most 21, since a size has at most 63 bits.
    largest = strata.groupBy("stratum").agg(F.max("n_docs").alias("n")).orderBy(F.desc("stratum")).collect()
    used = None
    for stratum, most_docs in largest:
        own = ratios.withColumn("stratum", F.lit(stratum))
        used = own if used is None else used.unionByName(own)
        plan = _with_ratio(strata.where(F.col("stratum") == stratum), own).where("p > 0")
        units = (sized.where((F.col("stratum") == stratum) & (F.col("size") > 0)).alias("d")
                 .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
                 .select("d.doc_id", "d.size", *[f"p.{c}" for c in PLAN], "p.p"))
        parts = []
        units = units.select(*PLAN, F.struct(
            F.xxhash64("doc_id", F.lit(seed)).alias("draw"), F.col("doc_id").cast("long").alias("doc_id"),
            F.col("size"), F.col("p")).cast(UNIT).alias("unit"))
        for level in range(1, max(1, math.ceil(math.log(max(most_docs, 2), BLOCK))) + 1):
            blocks = F.greatest(F.lit(1), F.ceil(F.col("n_docs") / float(BLOCK ** level))).cast("long")
            settled = tables.keep_table(_round_blocks(units, blocks, seed + level), "mixing")
            parts.append(settled.select(*PLAN, F.explode("done").alias("unit")).select(
                *PLAN, "unit.*").select(*columns, (F.col("whole") + F.col("extra")).alias("copies")))
            units = settled.select(*PLAN, F.col("open").alias("unit"))
        last = _decide_last(settled, most, seed)
        parts.append(last.select("open.doc_id", "source", "open.size", "source_size", "target",
                                 (F.col("whole") + F.col("extra")).alias("copies")))
        for part in parts:
            result = result.unionByName(part)
        ratios = tables.keep_table(
            ratios.alias("r").join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")), "left")
            .select("r.source", F.coalesce("l.next_ratio", "r.ratio").alias("ratio")), "mixing")
    if used is not None:
        # Documents taken a whole number of times: all strata at once, so that the plan stays small.
        same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.stratum") == F.col("p.stratum"))
        result = result.unionByName(
            sized.where("size > 0").alias("d").join(_with_ratio(strata, used).where("p = 0").alias("p"), same)
            .select("d.doc_id", "d.source", "d.size", "p.source_size", "p.target", F.col("p.whole").alias("copies")))
    return result.withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2, 3, repeating; no document more than 3 times."""
    return mix(tables.documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
