"""Silver and gold that follow the changes of a bronze table.

Silver has a typed copy of each bronze data folder, made once, and leaves out what
bronze's deletion sets leave out; so only added and changed rows are written, and
removed ones are hidden. Gold is kept as sums and counts per country, to which the
rows that came to silver are added and from which those that went are taken. Each
step records the version it has reached in its own commit, so a stopped run goes on
where it stopped and a change is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import changes
from telemetra.operators.row_changes import follow_folders, row_changes
from telemetra.plans import layers, table_jobs
from telemetra.schemas import GOLD_KEYS, GOLD_MEASURES, SILVER_SPEC
from telemetra.session import Workspace
from telemetra.sources import catalog
from telemetra.sources.versioned import VersionedTable

REACHED = "reached"


class FollowedLayers:
    """Silver and gold below a folder, kept up to date with a bronze table."""

    def __init__(self, bronze: VersionedTable, root: str):
        self.bronze = bronze
        self.typed = VersionedTable(bronze.spark, f"{root}/silver_rows")
        self.sums = VersionedTable(bronze.spark, f"{root}/gold_sums")

    def follow(self) -> tuple[bool, bool]:
        """Carry what is new in bronze on to silver and then to gold; whether each had anything to do."""
        return self._advance(self.bronze, self.typed, self._to_silver), self._advance(self.typed, self.sums, self._to_sums)

    @staticmethod
    def _advance(source: VersionedTable, target: VersionedTable, carry) -> bool:
        latest = source.latest()
        reached = target.record()["params"][REACHED] if target.exists() else None
        if reached == latest:
            return False
        carry(reached, latest)
        return True

    def _to_silver(self, before: int | None, after: int) -> None:
        follow_folders(self.bronze, after, self.typed, layers.to_silver, {src: dst for src, dst, _ in SILVER_SPEC},
                       {REACHED: after})

    def _to_sums(self, before: int | None, after: int) -> None:
        change, reached = F.col("change").cast("long"), {REACHED: after}
        new = row_changes(self.typed, before, after).select(*GOLD_KEYS, change.alias("rows"), *[
            c for m in GOLD_MEASURES for c in ((F.col(m) * change).alias(f"{m}_sum"),
                                               F.when(F.col(m).isNotNull(), change).alias(f"{m}_n"))])
        if self.sums.exists():
            new = new.unionByName(self.sums.read())
        totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in new.columns if c not in GOLD_KEYS]
        sums = new.groupBy(*GOLD_KEYS).agg(*totals).where("rows > 0").coalesce(1)  # one row per country
        if self.sums.exists():
            self.sums.overwrite(sums, "follow", reached)
        else:
            self.sums.create(sums, "build", reached)

    def silver(self) -> DataFrame:
        return self.typed.read()

    def gold(self) -> DataFrame:
        return self.sums.read().select(*GOLD_KEYS, *[
            (F.col(f"{m}_sum") / F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_n"))).alias(f"{m}_avg") for m in GOLD_MEASURES])


def layers_follow_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after inserts, updates and deletes of bronze, each carried on before the next."""
    ws = Workspace(spark, "followed")
    bronze = table_jobs.seed_bronze(spark, data_dir, ws)
    followed = FollowedLayers(bronze, ws.root)
    followed.follow()
    queued = table_jobs.queued_inserts(spark, data_dir).drop("batch_id")
    for change in (lambda: changes.insert_rows(bronze, changes.stamp_missing(queued)),
                   lambda: table_jobs.apply_type_updates(bronze),
                   lambda: changes.delete_keys(bronze, table_jobs.delete_requests(spark, data_dir), "device_id", "device_id")):
        change()
        followed.follow()
    catalog.bind(spark, bronze, ws.name("bronze"), ws.database)
    return layers.sort_nulls_first(followed.gold(), GOLD_KEYS)


GOLD_AFTER_CHANGES_SQL = """
SELECT cca3, avg(temp) AS temp_avg, avg(battery_level) AS battery_level_avg
FROM (SELECT device_id, cca3, temp, battery_level FROM device_readings
      UNION ALL SELECT device_id, cca3, temp, battery_level FROM reading_inserts)
WHERE device_id IS NULL OR device_id NOT IN (SELECT device_id FROM delete_requests WHERE device_id IS NOT NULL)
GROUP BY cca3"""
