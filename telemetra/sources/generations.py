"""Places whose content a later run replaces as a whole.

A place is a fixed folder. Every load writes a new numbered generation below it,
and readers take the newest complete one: a failed load changes nothing, and a
job that runs again, in this process or another, finds its tables where they
were. Earlier generations that this process wrote are removed once a new one is
complete; those of other processes stay for the storage's own retention rules,
and nothing reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import Workspace
from telemetra.sources.fs import HadoopFS
from telemetra.sources.versioned import VersionedTable

#: What a complete generation holds: a table's first commit, or the marker of a Spark write.
FIRST_COMMIT = "_log/" + "0" * 20 + ".json"
WRITTEN = "_SUCCESS"

#: Folders that this process wrote; only these are removed.
_WRITTEN_HERE: set[str] = set()


def _number(path: str) -> int:
    return int(path.rsplit("/g", 1)[1])


def _next(fs: HadoopFS, place: str) -> str:
    taken = [_number(f"/{name}") for name, _, _ in fs.list(place) if name[0] == "g" and name[1:].isdigit()]
    return f"{place}/g{max(taken, default=-1) + 1:06d}"


def fresh_table(spark: SparkSession, place: str) -> VersionedTable:
    """A table without versions; with its first one it becomes the place's current table."""
    return VersionedTable(spark, _next(HadoopFS(spark, place), place))


def current_table(spark: SparkSession, place: str) -> VersionedTable:
    complete = HadoopFS(spark, place).glob(f"{place}/g*/{FIRST_COMMIT}")
    if not complete:
        raise FileNotFoundError(f"no table at {place}")
    newest_one = max((c[:-len(FIRST_COMMIT) - 1] for c in complete), key=_number)
    return VersionedTable(spark, f"{place}/{newest_one.rpartition('/')[2]}")


def retire_others(table: VersionedTable) -> None:
    """Remove the other generations of a table's place that this process made."""
    place, _, own = table.root.rpartition("/")
    for name, _, _ in table.fs.list(place):
        other = VersionedTable(table.spark, f"{place}/{name}")
        if name != own and other.made_here():
            other.purge()


def replace_rows(df: DataFrame, place: str) -> str:
    """Write df as the place's new content; df may read the content it replaces."""
    fs = HadoopFS(df.sparkSession, place)
    new = _next(fs, place)
    df.write.parquet(new)
    for name, _, _ in fs.list(place):
        old = f"{place}/{name}"
        if old != new and old in _WRITTEN_HERE:
            fs.delete(old)
            _WRITTEN_HERE.discard(old)
    _WRITTEN_HERE.add(new)
    return new


def publish(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Write df as the new content of a workspace table, point the table's catalog name at it and read it back."""
    path = replace_rows(df, ws.path(name))
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW `{ws.database}`.`{ws.name(name)}` AS SELECT * FROM parquet.`{path}`")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def newest(spark: SparkSession, pattern: str) -> list[str]:
    """The newest complete folder of every place that the glob pattern names, in order of the places."""
    found: dict[str, str] = {}
    for marker in HadoopFS(spark, pattern).glob(f"{pattern}/g*/{WRITTEN}"):
        path = marker[:-len(WRITTEN) - 1]
        place = path.rpartition("/")[0]
        if place not in found or _number(path) > _number(found[place]):
            found[place] = path
    return [found[place] for place in sorted(found)]
