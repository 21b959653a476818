"""Which rows came and went between two versions of a table, and applying that elsewhere.

Changes are signed rows: ``change`` is 1 for an added row and -1 for a removed
one. Tables are bags, so a repeated row comes and goes once per copy.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.sources.versioned import VersionedTable, part_key

#: Copies of a row written out at a time.
COPIES = 10_000


def _reads_more(part, later) -> bool:
    """Whether both are the same folder, read up to a value that is larger in the later one."""
    return (isinstance(part, dict) and isinstance(later, dict) and part["path"] == later["path"]
            and "max" in part["where"] and "max" in later["where"] and part["where"]["max"] < later["where"]["max"])


def _listed(deletes: list[dict]) -> Column:
    """1 for a row that some inline deletion set lists, else 0."""
    listed = [F.coalesce(F.col(d["column"]).isin(d["values"]), F.lit(False)) for d in deletes]
    return reduce(Column.__or__, listed).cast("int")


def row_changes(table: VersionedTable, before: int | None, after: int) -> DataFrame:
    """The table's columns and ``change`` for every row that differs between two versions.

    Without a version before, every row is new. Only data folders that one version
    has and the other has not are read, and of folders that both have the rows
    that were deleted or came back in between."""
    schema = table.schema(after)

    def folders(version: int | None) -> dict:
        """Each data folder of a version with the deletion sets that apply to it."""
        if version is None:
            return {}
        record = table.record(version)
        sets = [({part_key(p) for p in d.get("applies_to", record["parts"])}, d) for d in record["deletes"]]
        return {part_key(p): (p, [d for scope, d in sets if part_key(p) in scope]) for p in record["parts"]}

    old, new = folders(before), folders(after)
    frames = []

    def add(part, deletes: list[dict], change: int) -> None:
        rows = reduce(table.without_deleted, deletes, table.part_rows(part, schema))
        frames.append(rows.withColumn("change", F.lit(change)))

    for key in [k for k in new if k not in old]:
        # A folder of which the later version reads more: only that is new.
        part, has = new[key]
        less = next((k for k, (p, had) in old.items() if k not in new and had == has and _reads_more(p, part)), None)
        if less is not None:
            above = part["where"] | {"above": old.pop(less)[0]["where"]["max"]}
            add(part | {"where": above}, has, 1)
            del new[key]
    for key in old.keys() | new.keys():
        part, had = old.get(key, (None, []))
        kept, has = new.get(key, (None, []))
        if part is not None and kept is not None:
            lifted, set_since = [d for d in had if d not in has], [d for d in has if d not in had]
            rows = reduce(table.without_deleted, [d for d in had if d in has], table.part_rows(part, schema))
            if not lifted or not set_since:
                for deleted in lifted or set_since:
                    frames.append(table.without_deleted(rows, deleted, keep=False)
                                  .withColumn("change", F.lit(1 if lifted else -1)))
                    rows = table.without_deleted(rows, deleted)
                continue
            if all("values" in d for d in lifted + set_since):
                frames.append(rows.withColumn("change", _listed(lifted) - _listed(set_since)).where("change != 0"))
                continue
        if part is not None:
            add(part, had, -1)
        if kept is not None:
            add(kept, has, 1)
    if not frames:
        return table.spark.createDataFrame([], schema).withColumn("change", F.lit(1))
    return reduce(DataFrame.unionByName, frames)


def follow_folders(source: VersionedTable, version: int, target: VersionedTable, convert: Callable[[DataFrame], DataFrame],
                   names: dict[str, str], params: dict) -> int:
    """Commit to target what a version of source holds, each row converted on its own.

    Data folders are converted once, when a version first has them; those that are new
    together become one. Deletion sets go along under the target's column names
    (``names``: source column to the target's, whose values compare alike). Where the
    target lacks the column, the rows that such a set leaves are converted anew."""
    record, schema = source.record(version), source.schema(version)
    known = target.record()["params"]["folders"] if target.exists() else []
    sets = [({part_key(p) for p in d.get("applies_to", record["parts"])}, d) for d in record["deletes"]]
    kept = [(scope, d) for scope, d in sets if d["column"] in names]
    # What is to be converted of each folder, and the deletion sets that then apply to it.
    wanted = {}
    for part in record["parts"]:
        applied = [{k: v for k, v in d.items() if k != "applies_to"} for scope, d in sets
                   if d["column"] not in names and part_key(part) in scope]
        wanted[json.dumps([part, applied], sort_keys=True)] = tuple(i for i, (scope, _) in enumerate(kept) if part_key(part) in scope)
    folders = []
    for group in known:
        later = {wanted.get(key) for key in group["of"]}
        if len(later) == 1 and None not in later:
            folders.append((group["folder"], later.pop()))
            for key in group["of"]:
                del wanted[key]
    for later in dict.fromkeys(wanted.values()):
        new = [key for key, sets_of in wanted.items() if sets_of == later]
        plain = [part for part, applied in map(json.loads, new) if isinstance(part, str) and not applied]
        frames = [source.folder_rows(plain, schema)] if plain else []
        frames += [reduce(source.without_deleted, applied, source.part_rows(part, schema))
                   for part, applied in map(json.loads, new) if not isinstance(part, str) or applied]
        folder = target.store(convert(reduce(DataFrame.unionByName, frames)), f"from{version}")
        known = [*known, {"of": new, "folder": folder}]
        folders.append((folder, later))
    deletes = []
    for i, (_, d) in enumerate(kept):
        own = {"column": names[d["column"]], "applies_to": [folder for folder, later in folders if i in later]}
        if "keys" in d:
            copied = next((g["folder"] for g in known if g["of"] == [d["keys"]]), None)
            if copied is None:
                copied = target.store(source.spark.read.parquet(f"{source.root}/{d['keys']}"), f"from{version}-keys")
                known = [*known, {"of": [d["keys"]], "folder": copied}]
            own["keys"] = copied
        deletes.append(d | own)
    typed = convert(source.spark.createDataFrame([], schema)).schema
    return target.compose([folder for folder, _ in folders], deletes, typed, "follow", params | {"folders": known})


def net_rows(signed: DataFrame) -> DataFrame:
    """The rows that signed rows leave, each as often as its signs add up to.

    Rows never removed pass as they are; only values that some removal names are counted."""
    columns = [c for c in signed.columns if c != "change"]
    marked = signed.withColumn("__value", F.xxhash64(*columns))
    removed = marked.where("change < 0").select("__value").distinct()
    untouched = marked.join(removed, "__value", "left_anti").select(columns)
    left = (marked.join(removed, "__value", "left_semi").groupBy(*columns).agg(F.sum("change").alias("__n")).where("__n > 0")
            .withColumn("__from", F.explode(F.sequence(F.lit(0), F.col("__n") - 1, F.lit(COPIES))))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.least(F.lit(COPIES), F.col("__n") - F.col("__from")).cast("int")))))
    return untouched.unionByName(left.select(columns))
