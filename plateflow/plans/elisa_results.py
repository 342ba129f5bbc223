"""ELISA results per patient, and their agreement with the instrument's own concentrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.labels import end_visit, patient_optional_prefix, strip_spaces
from plateflow.functions.numbers import parse_decimal
from plateflow.operators.reports import VISITS
from plateflow.plans.common import workbooks
from plateflow.plans.elisa import elisa_logistic_quantify
from plateflow.session import state_dir
from plateflow.sources import tables


def elisa_patient_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration per plate, patient and visit, from the raw readings.

    ``below`` and ``above`` count the wells outside the concentrations of the plate's standards
    and ``unread`` those without a concentration; ``concentration`` is the mean of the others.
    """
    out = state_dir(spark, "elisa_patients")
    wells = elisa_logistic_quantify(spark, tables_dir, out)
    span = (spark.read.parquet(f"{out}/standards").groupBy("plate_id")
            .agg(F.min("conc").alias("lo"), F.max("conc").alias("hi")))
    label = strip_spaces(F.col("sample"))
    rows = (wells.select("plate_id", "conc_diluted", "conc_undiluted",
                         patient_optional_prefix(label).alias("patient"), end_visit(label).alias("visit"))
            .where(F.col("patient").isNotNull() & F.col("visit").isin(list(VISITS)))
            .join(workbooks(spark, tables_dir, "singleplex").select("plate_id"), "plate_id", "left_semi")
            .join(span, "plate_id", "left"))
    conc = F.col("conc_diluted")
    return rows.groupBy("plate_id", "patient", "visit").agg(
        F.count(F.lit(1)).alias("wells"),
        F.count(F.when(conc < F.col("lo"), 1)).alias("below"),
        F.count(F.when(conc > F.col("hi"), 1)).alias("above"),
        F.count(F.when(conc.isNull(), 1)).alias("unread"),
        F.avg(F.when(conc.between(F.col("lo"), F.col("hi")), F.col("conc_undiluted"))).alias("concentration"))


def instrument_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias and 95% limits of agreement, per plate, of the fitted concentrations against those
    that the instrument exported, as ratios.

    A well that was read more than once counts with the mean of its fitted concentrations.
    """
    books = workbooks(spark, tables_dir, "singleplex").select("plate_id", "sample_dilution")
    instrument = (tables.analysis_results(spark, tables_dir).where(F.col("role").contains("Unknown"))
                  .join(books, "plate_id")
                  .select("plate_id", "well", (parse_decimal(F.col("conc")) * F.col("sample_dilution")).alias("value"))
                  .where("value > 0"))
    own = (elisa_logistic_quantify(spark, tables_dir).where("conc_undiluted > 0")
           .groupBy("plate_id", "well").agg(F.avg("conc_undiluted").alias("own")))
    d = F.ln(F.col("own") / F.col("value"))
    out = (instrument.join(own, ["plate_id", "well"], "left").groupBy("plate_id")
           .agg(F.count(F.lit(1)).alias("n_instrument"), F.count("own").alias("n_both"),
                F.avg(d).alias("mean"), F.stddev_samp(d).alias("sd")))
    return out.select("plate_id", "n_instrument", "n_both", F.exp("mean").alias("bias"),
                      F.exp(F.col("mean") - 1.96 * F.col("sd")).alias("lower"),
                      F.exp(F.col("mean") + 1.96 * F.col("sd")).alias("upper"))
