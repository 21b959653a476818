"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept, as Parquet in the cluster's shared
folder, so a stopped run loses one stage at most. All stages but the last keep
the columns of the documents table. Null and empty texts fail the first stage;
an empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import minmax_dedup, packing, quality_rules, source_mix, suffix_dedup
from telemetra.llm.tables import read, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minmax_dedup.drop_near_duplicates(docs)


def without_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with no word left go."""
    short = suffix_dedup.without_repeats(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return short.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated until the sources have their target shares."""
    return source_mix.mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of fixed length."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_passages),
    ("source mix", weighted_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
