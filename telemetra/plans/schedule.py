"""The nine table jobs as a schedule: fixed tables and names, one shared run log.

A job run again replaces its own table, wherever and whenever it last ran; only
the log grows, by one row per job and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.plans import ingest, table_jobs
from telemetra.session import Workspace, new_run_dir
from telemetra.sources.fs import HadoopFS
from telemetra.sources.generations import current_table
from telemetra.sources.runlog import append_rows, read_log
from telemetra.sources.tables import read_table

#: Run-log code, job, and the table that shows its result.
JOBS = (
    ("LDI01", ingest.bronze_initial_load, "bronze"),
    ("LDM01", ingest.medallion_ingest, "gold"),
    ("APS01", table_jobs.bulk_insert_statements, "bronze"),
    ("APF01", table_jobs.bulk_insert_rewrite, "bronze"),
    ("TYS01", table_jobs.type_update_statements, "bronze"),
    ("TYF01", table_jobs.type_recode_rewrite, "bronze"),
    ("RMS01", table_jobs.delete_statements, "bronze"),
    ("RMF01", table_jobs.delete_filter_rewrite, "bronze"),
    ("RST01", table_jobs.restore_first_version, "bronze"),
)


def job_workspace(spark: SparkSession, root: str, code: str, database: str = "telemetra_jobs") -> Workspace:
    """The same folder, names and log for every run of a job under root."""
    return Workspace(spark, code, database, root=f"{root}/{code}", run_log=f"{root}/run_log", prefix=code.lower())


def run_jobs(spark: SparkSession, data_dir: str, root: str) -> None:
    """Every job once, in order."""
    for code, job, _ in JOBS:
        job(spark, data_dir, ws=job_workspace(spark, root, code))


def job_results(spark: SparkSession, root: str) -> DataFrame:
    """Per job: versions and current rows of its table, and its rows in the shared log."""
    tables = [(code, current_table(spark, f"{root}/{code}/{name}")) for code, _, name in JOBS]
    rows = [(code, table.latest() + 1, table.read().count()) for code, table in tables]
    logged = read_log(spark, f"{root}/run_log").groupBy("execution").agg(F.count("*").alias("log_rows"))
    return spark.createDataFrame(rows, "execution string, versions long, table_rows long").join(logged, "execution")


def job_suite_run(spark: SparkSession, data_dir: str, rounds: int = 2, root: str | None = None) -> DataFrame:
    """All jobs, as often as ``rounds`` says, on the tables under root; the log starts as the stored one."""
    root = root or new_run_dir(spark, "job_suite")
    if not HadoopFS(spark, root).exists(f"{root}/run_log"):
        append_rows(read_table(spark, data_dir, "run_log"), f"{root}/run_log")
    for _ in range(rounds):
        run_jobs(spark, data_dir, root)
    return job_results(spark, root)
