"""Versioned tables over plain, write-once Parquet folders.

A table is a root folder holding

* ``data/<part>/``: ordinary Spark Parquet outputs, each written once and never
  changed, and
* ``_log/<version>.json``: one small commit record, created only after its data
  is fully written (and refusing to overwrite an existing one). A record stands
  for one version, or for a run of versions from that number on that differ in
  one value each, such as many one-key deletes; the next record's number follows
  the last of them.

A commit record lists the data folders that make up the version and,
optionally, key-deletion sets: folders of keys whose rows the version leaves
out (rows whose key is NULL are never removed this way). So a restore, and a
run of many one-key deletes, commit versions without rewriting any rows; the
rows are rewritten only by full rewrites and by compaction. A version that no
commit record stands for does not exist, so a failed write leaves the previous
version current.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import time
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.sources.fs import HadoopFS

_LOG = "_log"
_DATA = "data"

#: Versions that one commit record stands for at most.
_RUN = 10_000

#: Up to so many deleted keys are sent to every task, so that the table's rows are not shuffled to meet them.
_FEW_KEYS = 1_000_000

# Roots whose first version this process wrote; only these may be purged.
_MADE_HERE: set[str] = set()


class SchemaMismatch(ValueError):
    """Rows offered to a table do not match its columns by name and type."""


class CommitConflict(RuntimeError):
    """Another writer committed the version first."""


class VersionNotFound(KeyError):
    """The asked-for version was never committed."""


def check_schema(expected: T.StructType, df: DataFrame, by_name: bool = True) -> DataFrame:
    """Return df's columns in the table's order, or raise SchemaMismatch.

    By name, the column sets must be equal and each column must have the
    table's type. By position, there must be as many columns, each of the
    table's type at its place; the result takes the table's names.
    """
    got = df.schema
    if by_name:
        want = {f.name: f.dataType for f in expected.fields}
        have = {f.name: f.dataType for f in got.fields}
        if set(want) != set(have) or len(got.fields) != len(expected.fields):
            raise SchemaMismatch(
                f"columns {sorted(have)} do not match the table's {sorted(want)}"
            )
        wrong = [n for n in want if want[n] != have[n]]
        if wrong:
            raise SchemaMismatch(
                "wrong types for " + ", ".join(f"{n}: {have[n].simpleString()}" for n in wrong)
            )
        return df.select([F.col(f"`{f.name}`") for f in expected.fields])
    if len(got.fields) != len(expected.fields):
        raise SchemaMismatch(f"{len(got.fields)} columns offered, table has {len(expected.fields)}")
    wrong = [
        (i, g.dataType, e.dataType)
        for i, (g, e) in enumerate(zip(got.fields, expected.fields))
        if g.dataType != e.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"wrong types by position: {wrong}")
    return df.toDF(*[f.name for f in expected.fields])


def is_external(part: str) -> bool:
    """A data folder given as an absolute path or URI rather than relative to the root."""
    return part.startswith("/") or re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", part) is not None


def natural_key(value):
    """Sort key that orders 'day9' before 'day10' and numbers numerically."""
    if isinstance(value, (int, float)):
        return (0, value)
    return (1, tuple(int(t) if t.isdigit() else t for t in re.split(r"(\d+)", str(value))))


def part_key(part) -> str:
    """A hashable name for a data folder entry (a path, or a filtered folder)."""
    return part if isinstance(part, str) else json.dumps(part, sort_keys=True)


def _last_of(entry: dict) -> int:
    """The last version that a commit record stands for."""
    return entry["version"] + len(entry["steps"]["values"]) - 1 if "steps" in entry else entry["version"]


def _version_of(entry: dict, version: int) -> dict:
    """One version of a commit record.

    In a run of versions, each has one value of its own. It bounds the newest
    deletion set or the newest data folder, and it is a parameter of the commit."""
    if "steps" not in entry:
        return entry
    steps, i = entry["steps"], version - entry["version"]
    value, field = steps["values"][i], steps["field"]
    one = {k: v for k, v in entry.items() if k != "steps"}
    one |= {"version": version, "params": entry["params"] | {steps["param"]: value}}
    *before, newest = entry[steps["of"]]
    if steps["of"] == "deletes":
        newest = newest | {field: value}
    else:
        where = newest["where"]
        bound = where.get("in", []) + steps["values"][:i + 1] if field == "in" else value
        newest = newest | {"where": where | {field: bound}}
    return one | {steps["of"]: [*before, newest]}


class VersionedTable:
    """A table at a root path, with numbered versions from 0.

    Data folders are named relative to the root, except folders of a table
    created by :meth:`clone_files`, which are referenced where they are (and
    only read, never changed or removed)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)
        # Commit records never change once written, so they are cached, by first version.
        self._entries: dict[int, dict] = {}

    # ----- commit log -------------------------------------------------
    def _record_path(self, version: int) -> str:
        return f"{self.root}/{_LOG}/{version:020d}.json"

    def _entry(self, first: int) -> dict | None:
        """The commit record that starts with a version, if there is one."""
        if first not in self._entries:
            path = self._record_path(first)
            if not self.fs.exists(path):
                return None
            text = self.fs.read_text(path)
            for _ in range(50):
                if text.endswith("}"):
                    break
                time.sleep(0.1)  # its writer has created the file but not finished it
                text = self.fs.read_text(path)
            self._entries[first] = json.loads(text)
        return self._entries[first]

    def _log(self) -> Iterator[dict]:
        """Every commit record, oldest first."""
        entry = self._entry(0)
        while entry is not None:
            yield entry
            entry = self._entry(_last_of(entry) + 1)

    def latest(self) -> int:
        """The newest committed version: from the newest record seen on, or
        else from the newest in a listing of the log."""
        first = max(self._entries) if self._entries else self.fs.last_number(f"{self.root}/{_LOG}", ".json")
        if first is None:
            raise VersionNotFound(f"no table at {self.root}")
        last = _last_of(self._entry(first))
        while (entry := self._entry(last + 1)) is not None:
            last = _last_of(entry)
        return last

    def versions(self) -> list[int]:
        try:
            return list(range(self.latest() + 1))
        except VersionNotFound:
            return []

    def exists(self) -> bool:
        return 0 in self._entries or self.fs.exists(self._record_path(0))

    def record(self, version: int | None = None) -> dict:
        if version is None:
            version = self.latest()
        known = [first for first in self._entries if first <= version]
        entry = self._entries[max(known)] if known else None
        if entry is None or _last_of(entry) < version:
            entry = self._entry(version) if version >= 0 else None
        if entry is None:  # within a run that was not read yet
            entry = next((e for e in self._log() if e["version"] <= version <= _last_of(e)), None)
        if entry is None:
            raise VersionNotFound(f"version {version} of {self.root} does not exist")
        return _version_of(entry, version)

    def schema(self, version: int | None = None) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.record(version)["schema"]))

    def _commit(self, operation: str, parts: list[str], deletes: list[dict],
                schema: T.StructType, params: dict | None = None,
                version: int | None = None, steps: dict | None = None) -> int:
        """Commit one version, or with steps a run of them; returns the last."""
        if version is None:
            version = self.latest() + 1 if self.exists() else 0
        rec = {
            "version": version,
            "operation": operation,
            "parts": parts,
            "deletes": deletes,
            "schema": schema.json(),
            "params": params or {},
            "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        }
        if steps:
            rec["steps"] = steps
        if not self.fs.write_new(self._record_path(version), json.dumps(rec)):
            raise CommitConflict(f"another writer committed version {version} of {self.root}")
        self._entries[version] = rec
        return _last_of(rec)

    def _new_part(self, label: str) -> str:
        return f"{_DATA}/{label}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame, label: str, partition_by: str | None = None) -> str:
        part = self._new_part(label)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.root}/{part}")
        return part

    # ----- reads -------------------------------------------------------
    def _abs(self, part) -> str:
        if isinstance(part, dict):
            part = part["path"]
        return part if is_external(part) else f"{self.root}/{part}"

    def paths(self, version: int | None = None) -> list[str]:
        return [self._abs(p) for p in self.record(version)["parts"]]

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version (the latest by default).

        A deletion set applies only to the data folders that were part of the
        table when it was committed; folders are read in groups that share
        the same deletion sets."""
        rec = self.record(version)
        schema = T.StructType.fromJson(json.loads(rec["schema"]))
        specs = rec["deletes"]
        scopes = [{part_key(x) for x in s.get("applies_to", rec["parts"])} for s in specs]
        groups: dict[tuple, list[str]] = {}
        filtered: list[tuple[tuple, dict]] = []
        for p in rec["parts"]:
            applies = tuple(i for i, sc in enumerate(scopes) if part_key(p) in sc)
            if isinstance(p, dict):
                filtered.append((applies, p))
            else:
                groups.setdefault(applies, []).append(self._abs(p))
        frames = []
        for applies, paths in groups.items():
            frames.append((applies, self.spark.read.schema(schema).parquet(*paths)))
        for applies, p in filtered:
            frames.append((applies, self.part_rows(p, schema)))
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = None
        for applies, df in frames:
            for i in applies:
                df = self.without_deleted(df, specs[i])
            out = df if out is None else out.unionByName(df)
        return out

    def folder_rows(self, parts: list[str], schema: T.StructType) -> DataFrame:
        """The rows of whole data folders as written, in one scan."""
        return self.spark.read.schema(schema).parquet(*[self._abs(p) for p in parts])

    def part_rows(self, part, schema: T.StructType) -> DataFrame:
        """The rows of one data folder as written, whatever was deleted since."""
        if isinstance(part, str):
            return self.spark.read.schema(schema).parquet(self._abs(part))
        w = part["where"]
        extra = T.StructType.fromJson({"type": "struct", "fields": [json.loads(w["field"])]})
        df = self.spark.read.schema(T.StructType(schema.fields + extra.fields)).parquet(self._abs(part))
        wanted = F.col(w["column"]).isin(w["in"]) if "in" in w else F.col(w["column"]) <= F.lit(w["max"])
        if "above" in w:
            wanted &= F.col(w["column"]) > F.lit(w["above"])
        return df.where(wanted).drop(w["column"])

    def without_deleted(self, df: DataFrame, spec: dict, keep: bool = True) -> DataFrame:
        """The rows that a deletion set leaves, or with keep=False those it removes."""
        column = spec["column"]
        if "values" in spec:
            # A short inline list: a plain filter, pushed down to the scan.
            listed = F.col(column).isin(spec["values"])
            return df.where(F.col(column).isNull() | ~listed if keep else listed)
        keys = (
            self.spark.read.parquet(f"{self.root}/{spec['keys']}")
            .where(F.col("key") <= F.lit(spec["key_max"]))
            .select(F.col("key").alias("__del_key"))
        )
        if spec.get("key_count", _FEW_KEYS + 1) <= _FEW_KEYS:
            keys = F.broadcast(keys)
        return df.join(keys, df[column] == keys["__del_key"], "left_anti" if keep else "left_semi")

    def history(self) -> DataFrame:
        """version, operation and row count of every committed version."""
        counts = [
            self.read(v).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(v).cast("bigint").alias("version"),
                F.lit(self.record(v)["operation"]).alias("operation"),
                "rows",
            )
            for v in self.versions()
        ]
        return reduce(DataFrame.unionAll, counts)

    # ----- writes ------------------------------------------------------
    def create(self, df: DataFrame, operation: str = "write", params: dict | None = None) -> int:
        """Write df as version 0 of a table that does not exist yet."""
        if self.exists():
            raise FileExistsError(f"table already exists at {self.root}")
        _MADE_HERE.add(self.fs.qualify(self.root))
        part = self._write(df, "v0")
        return self._commit(operation, [part], [], df.schema, params)

    def clone_files(self, paths: list[str], schema: T.StructType, operation: str = "clone") -> int:
        """Version 0 made of existing Parquet files, without copying them.

        Only the schema's columns are read from the files (by name), so a
        wider source can back a narrower table. The commit lists the files
        themselves, so a file added to a source folder later changes no stored
        version. The files are referenced, not owned: later versions write
        their own folders and purge leaves the files alone."""
        if self.exists():
            raise FileExistsError(f"table already exists at {self.root}")
        _MADE_HERE.add(self.fs.qualify(self.root))
        parts = [file for p in paths for file in self.fs.data_files(p)]
        return self._commit(operation, parts, [], schema, {"source": paths}, version=0)

    def store(self, df: DataFrame, label: str) -> str:
        """Write df as a data folder that no version has yet; for :meth:`compose`."""
        return self._write(df, label)

    def compose(self, parts: list, deletes: list[dict], schema: T.StructType, operation: str, params: dict | None = None) -> int:
        """Commit a version made of stored data folders and deletion sets; the first one creates the table."""
        if not self.exists():
            _MADE_HERE.add(self.fs.qualify(self.root))
        return self._commit(operation, parts, deletes, schema, params)

    def overwrite(self, df: DataFrame, operation: str = "rewrite", params: dict | None = None,
                  by_name: bool = True) -> int:
        """Replace the rows with df as a new version; df may read this table."""
        df = check_schema(self.schema(), df, by_name=by_name)
        part = self._write(df, f"v{self.latest() + 1}")
        return self._commit(operation, [part], [], self.schema(), params)

    def append(self, df: DataFrame, operation: str = "insert", params: dict | None = None,
               by_name: bool = True, new_columns: tuple[str, ...] = ()) -> int:
        """Add df's rows as a new version; columns are checked before writing.

        Columns named in new_columns widen the table from this version on; rows
        written before have NULL there, and earlier versions read as they were."""
        schema = T.StructType(self.schema().fields + [df.schema[c] for c in new_columns])
        df = check_schema(schema, df, by_name=by_name)
        rec = self.record()
        part = self._write(df, f"v{rec['version'] + 1}")
        return self._commit(operation, rec["parts"] + [part], rec["deletes"], schema, params)

    def append_batches(self, df: DataFrame, batch_col: str, operation: str = "insert",
                       delivery: str | None = None) -> list[int]:
        """Append each batch of df as its own version, in ascending batch order.

        All batches are written by one Spark job, ordered by batch; then one
        version per batch is committed, so version k holds the batches up to
        the k-th. Batches already committed by an earlier run (recorded in
        the commit's params) are skipped, which makes a rerun safe. A batch may
        come in several deliveries, each with a name of its own; then only what
        the same delivery committed is skipped.
        """
        schema = self.schema()
        cols = [c for c in df.columns if c != batch_col]
        check_schema(schema, df.select(cols))
        done = self.committed_params("batch", {"delivery": delivery})
        pending = df.where(~F.col(batch_col).isin(list(done))) if done else df
        ordered = pending.select([F.col(batch_col)] + [F.col(f.name) for f in schema.fields])
        rec = self.record()
        part = self._write(ordered.sortWithinPartitions(batch_col), f"v{rec['version'] + 1}-batches")
        batch = T.StructField(batch_col, df.schema[batch_col].dataType, True)
        # One value per version to be committed.
        written = self.spark.read.schema(T.StructType([batch])).parquet(f"{self.root}/{part}").distinct()
        batches = [row[0] for row in written.collect()]
        if None in batches:
            raise ValueError(f"rows without a {batch_col}")
        batches.sort(key=natural_key)
        # Version k holds the batches up to the k-th: the folder is referenced
        # once, with a filter that skips the files and row groups of later ones.
        # Text order need not match batch order, so text batches are named.
        field = "max" if isinstance(batch.dataType, T.IntegralType) else "in"
        params = {} if delivery is None else {"delivery": delivery}
        last = rec["version"]
        for at in range(0, len(batches), _RUN):
            where = {"column": batch_col, "field": json.dumps(batch.jsonValue())}
            if field == "in":
                where["in"] = batches[:at]
            last = self._commit(operation, rec["parts"] + [{"path": part, "where": where}], rec["deletes"], schema,
                                params, version=last + 1,
                                steps={"of": "parts", "field": field, "param": "batch", "values": batches[at:at + _RUN]})
        return list(range(rec["version"] + 1, last + 1))

    def committed_params(self, key: str, among: dict | None = None) -> set:
        """Values of params[key] over all commits (e.g. applied batches), or over those with the params in among."""
        out = set()
        for entry in self._log():
            if any(entry["params"].get(k) != v for k, v in (among or {}).items()):
                continue
            if "steps" in entry and entry["steps"]["param"] == key:
                out.update(entry["steps"]["values"])
            elif entry["params"].get(key) is not None:
                out.add(entry["params"][key])
        return out

    def delete_keys(self, keys: DataFrame, column: str, key_col: str = "key",
                    operation: str = "delete") -> list[int]:
        """One version per distinct non-NULL key, ascending: each removes the rows
        whose column equals that key; rows with a NULL column are kept.

        The distinct keys are written once; version k then records that it
        deletes every listed key up to the k-th smallest. No table rows are
        rewritten until the next rewrite or compaction.
        """
        schema = self.schema()
        key_type = schema[column].dataType
        distinct_keys = (
            keys.where(F.col(key_col).isNotNull())
            .select(F.col(key_col).cast(key_type).alias("key"))
            .distinct()
        )
        rec = self.record()
        part = self._write(distinct_keys, f"v{rec['version'] + 1}-keys")
        stored = self.spark.read.parquet(f"{self.root}/{part}")
        n = stored.count()
        # One version per key is what this operation promises, so the keys
        # are streamed to the driver in order, one range partition (at most
        # about 100,000 keys) at a time, and committed in runs.
        ordered = stored.repartitionByRange(max(1, -(-n // 100_000)), "key").sortWithinPartitions("key")
        keys_in_order = (row["key"] for row in ordered.toLocalIterator(prefetchPartitions=True))
        last = rec["version"]
        spec = {"column": column, "keys": part, "key_count": n, "applies_to": rec["parts"]}
        while run := list(islice(keys_in_order, _RUN)):
            last = self._commit(operation, rec["parts"], rec["deletes"] + [spec], schema, version=last + 1,
                                steps={"of": "deletes", "field": "key_max", "param": "key", "values": run})
        return list(range(rec["version"] + 1, last + 1))

    def replace_matching(self, column: str, values: list, new_rows: DataFrame,
                         operation: str = "update", params: dict | None = None) -> int:
        """Commit a version in which the rows whose column is in values are
        replaced by new_rows. Only new_rows are written; the replaced rows are
        hidden by an inline deletion set on the folders they live in (rows
        whose column is NULL are never hidden)."""
        schema = self.schema()
        new_rows = check_schema(schema, new_rows)
        rec = self.record()
        part = self._write(new_rows, f"v{rec['version'] + 1}-{operation}")
        spec = {"column": column, "values": list(values), "applies_to": rec["parts"]}
        return self._commit(operation, rec["parts"] + [part], rec["deletes"] + [spec], schema, params,
                            version=rec["version"] + 1)

    def replace_matching_steps(self, column: str, values: list, new_rows: DataFrame, step_col: str,
                               operation: str = "update") -> list[int]:
        """Commit one version per step k = 1..len(values): version k replaces
        the rows whose column is in values[:k] by the new rows of steps <= k.

        new_rows carries the step number in step_col and is written once,
        partitioned by step; each version reads it with a partition filter
        and hides the replaced rows with an inline deletion set. The caller
        guarantees that no step's new rows match a later step's value."""
        schema = self.schema()
        check_schema(schema, new_rows.drop(step_col))
        rec = self.record()
        part = self._write(new_rows.select(F.col(step_col), *[F.col(f.name) for f in schema.fields]),
                           f"v{rec['version'] + 1}-{operation}", partition_by=step_col)
        field = json.dumps(T.StructField(step_col, new_rows.schema[step_col].dataType, True).jsonValue())
        versions = []
        for k in range(1, len(values) + 1):
            entry = {"path": part, "where": {"column": step_col, "max": k, "field": field}}
            spec = {"column": column, "values": list(values[:k]), "applies_to": rec["parts"]}
            versions.append(self._commit(operation, rec["parts"] + [entry], rec["deletes"] + [spec], schema,
                                         {"step": k}, version=rec["version"] + k))
        return versions

    def restore(self, version: int) -> int:
        """Make an earlier version current again, as a new version (no copy)."""
        rec = self.record(version)
        return self._commit(
            "restore", rec["parts"], rec["deletes"],
            T.StructType.fromJson(json.loads(rec["schema"])), {"restored": version},
        )

    def compact(self, target_file_bytes: int = 128 * 1024 * 1024) -> int:
        """Rewrite the current rows as one new version in fewer, larger files."""
        _, size = self._data_size()
        files = max(1, -(-size // target_file_bytes))
        df = self.read().coalesce(files)
        part = self._write(df, f"v{self.latest() + 1}-compact")
        return self._commit("compact", [part], [], self.schema(), {"files": files})

    def _data_size(self, version: int | None = None) -> tuple[int, int]:
        files = size = 0
        for p in self.paths(version):
            c, s = self.fs.tree_size(p)
            files += c
            size += s
        return files, size

    def file_count(self, version: int | None = None) -> int:
        return self._data_size(version)[0]

    def made_here(self) -> bool:
        """Whether this process wrote the table's first version."""
        return self.fs.qualify(self.root) in _MADE_HERE

    def purge(self) -> None:
        """Delete the table's data and history.

        Only a table first written by this process may be purged, and only
        when its root holds nothing but the table's own folders.
        """
        qualified = self.fs.qualify(self.root)
        entries = self.fs.list(self.root)
        if not entries:
            return
        strangers = [n for n, _, _ in entries if n not in (_LOG, _DATA)]
        if strangers:
            raise PermissionError(f"{self.root} holds more than a table: {strangers[:5]}")
        if not self.made_here():
            raise PermissionError(f"{self.root} was not created by this process; not purging")
        self.fs.delete(self.root)
        _MADE_HERE.discard(qualified)
        self._entries.clear()
