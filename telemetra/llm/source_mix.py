"""Mix sources to target weights by Poisson replication.

A document of source s appears k times, where k follows a Poisson distribution
whose mean is the repetition rate that brings s to its target share. k comes
from inverting the distribution at a number hashed from the seed and the
document's id, so a rerun, a retry or another partitioning gives the same mix.
The copies are then spread over the whole output in hash order.

Work per document does not depend on how common its source is, and sources are
counted with partial sums, so a source holding a third of all rows is no hot
spot. Null sources form a source of their own. An empty or null text weighs
nothing, and a source without any text keeps rate 1. Repeated rows draw the same number. Empty input gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read

#: Target shares grow with this power of a source's characters: 1 keeps the mix, 0 makes all sources equal.
TEMPERATURE = 0.5


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     temperature: float = TEMPERATURE) -> DataFrame:
    """One row per source: its characters and the mean number of copies of its documents.

    The mix keeps the corpus's total characters. With ``weights``, sources that
    it does not name have weight 0 and leave the mix; otherwise weights follow
    the temperature.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars"))
    if weights is None:
        weight = F.when(F.col("chars") > 0, F.pow("chars", F.lit(temperature))).otherwise(0.0)
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(F.try_element_at(named, F.col("source")) if weights else named, F.lit(0.0)).cast("double")
    weighted = sizes.withColumn("weight", weight)
    total = weighted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("chars") > 0, F.try_divide(F.col("weight") * F.col("all_chars"),
                                                  F.col("all_weight") * F.col("chars")))
    return weighted.join(F.broadcast(total)).select("source", "chars", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until what remains is below 1e-15.

    Terms are summed in the logarithm, so large rates do not underflow.
    """
    last = (rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.ln(rate) - F.ln(k.cast("double"))
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.when(rate <= 0, F.array(F.lit(1.0))).otherwise(
        F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"])


def uniform(seed: int, key: Column) -> Column:
    """A number in [0, 1) fixed by seed and key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = TEMPERATURE,
          seed: int = 17) -> DataFrame:
    """The columns of docs, each row repeated by its count, in shuffled order."""
    rates = repetition_rates(docs, weights, temperature).select(
        F.col("source").alias("rate_source"), poisson_steps(F.col("rate")).alias("steps"))
    drawn = docs.select(F.struct("*").alias("row")).withColumn("u", uniform(seed, F.col("row.doc_id")))
    counted = drawn.join(rates, F.col("row.source").eqNullSafe(F.col("rate_source")))
    copies = F.size(F.filter("steps", lambda p: p <= F.col("u")))
    repeated = counted.withColumn("copies", copies).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = repeated.withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return place.repartition(parts, "place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the whole documents table."""
    return mixed(read(spark, data_dir, "documents"))
