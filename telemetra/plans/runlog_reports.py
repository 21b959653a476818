"""Reports over the audit log of job runs.

An identical row appended twice is one run logged twice, so the log is
deduplicated first. A run is timed when ex_time is present and not negative
(clock skew can make it negative).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.tables import read_table

# Statement-per-row jobs and their single-rewrite counterparts, by job code.
VARIANT_PAIRS = [("APS01", "APF01"), ("TYS01", "TYF01"), ("RMS01", "RMF01")]


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def summarize_runs(log: DataFrame) -> DataFrame:
    runs = log.distinct()
    timed = F.col("ex_time").isNotNull() & (F.col("ex_time") >= 0)
    t = F.when(timed, F.col("ex_time"))
    return runs.groupBy("execution", "executed_in").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count(t).cast("bigint").alias("timed_runs"),
        F.avg(t).alias("mean_seconds"), F.min(t).alias("min_seconds"), F.max(t).alias("max_seconds"),
    )


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and wall-clock statistics per (execution, executed_in)."""
    return summarize_runs(run_log(spark, data_dir))


def run_log_variant_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds of each statement-style job against its rewrite-style
    counterpart, per place of execution, and their ratio."""
    s = summarize_runs(run_log(spark, data_dir)).where(F.col("timed_runs") > 0) \
        .select("execution", "executed_in", "mean_seconds")
    pairs = spark.createDataFrame(VARIANT_PAIRS, "statement_job string, rewrite_job string")
    places = pairs.join(s, (s["execution"] == pairs["statement_job"]) | (s["execution"] == pairs["rewrite_job"])) \
        .select("statement_job", "rewrite_job", "executed_in").distinct()
    st = s.select(F.col("execution").alias("__sj"), F.col("executed_in").alias("__si"),
                  F.col("mean_seconds").alias("statement_mean"))
    rw = s.select(F.col("execution").alias("__rj"), F.col("executed_in").alias("__ri"),
                  F.col("mean_seconds").alias("rewrite_mean"))
    out = places.join(st, (F.col("statement_job") == F.col("__sj")) & F.col("executed_in").eqNullSafe(F.col("__si")), "left") \
        .join(rw, (F.col("rewrite_job") == F.col("__rj")) & F.col("executed_in").eqNullSafe(F.col("__ri")), "left")
    return out.select("statement_job", "rewrite_job", "executed_in", "statement_mean", "rewrite_mean",
                      F.try_divide(F.col("statement_mean"), F.col("rewrite_mean")).alias("speedup"))


def run_log_latest_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row with the greatest ex_date of each job code."""
    log = run_log(spark, data_dir)
    row = F.struct("executed_in", "ex_time", "description", "ex_date")
    return log.groupBy("execution").agg(F.max_by(row, F.col("ex_date")).alias("r")).select("execution", "r.*")


# ----- reference SQL (DuckDB) for tests ------------------------------------------
RUN_LOG_SUMMARY_SQL = """
SELECT execution, executed_in, count(*) AS runs,
  count(*) FILTER (WHERE ex_time >= 0) AS timed_runs,
  avg(ex_time) FILTER (WHERE ex_time >= 0) AS mean_seconds,
  min(ex_time) FILTER (WHERE ex_time >= 0) AS min_seconds,
  max(ex_time) FILTER (WHERE ex_time >= 0) AS max_seconds
FROM (SELECT DISTINCT * FROM run_log) GROUP BY 1, 2"""

RUN_LOG_VARIANT_SPEEDUP_SQL = """
WITH s AS (SELECT execution, executed_in, avg(ex_time) AS m FROM (SELECT DISTINCT * FROM run_log)
           WHERE ex_time >= 0 GROUP BY 1, 2),
p AS (SELECT * FROM (VALUES ('APS01', 'APF01'), ('TYS01', 'TYF01'), ('RMS01', 'RMF01')) t(statement_job, rewrite_job)),
places AS (SELECT DISTINCT p.statement_job, p.rewrite_job, s.executed_in FROM p JOIN s
           ON s.execution = p.statement_job OR s.execution = p.rewrite_job)
SELECT pl.statement_job, pl.rewrite_job, pl.executed_in, a.m AS statement_mean, b.m AS rewrite_mean,
       a.m / b.m AS speedup
FROM places pl
LEFT JOIN s a ON a.execution = pl.statement_job AND a.executed_in IS NOT DISTINCT FROM pl.executed_in
LEFT JOIN s b ON b.execution = pl.rewrite_job AND b.executed_in IS NOT DISTINCT FROM pl.executed_in"""

RUN_LOG_LATEST_PER_JOB_SQL = """
SELECT execution, executed_in, ex_time, description, ex_date FROM (
  SELECT *, row_number() OVER (PARTITION BY execution ORDER BY ex_date DESC) AS rn FROM run_log) WHERE rn = 1"""
