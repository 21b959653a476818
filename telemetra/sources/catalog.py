"""Binding catalog names to versioned tables.

A name is a view over the folders of the table's current version, replaced
after every write. A view (rather than an external table) means a raw
``INSERT INTO`` through the catalog cannot alter a stored version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.sources.versioned import VersionedTable, part_key


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def bind(spark: SparkSession, table: VersionedTable, name: str, database: str | None = None) -> str:
    """Create the database if needed and point name at the current version."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        full = f"{database}.{name}"
    else:
        full = name
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(full)} AS {version_sql(table)}")
    return full


def version_sql(table: VersionedTable) -> str:
    """SQL over the files of a table's current version, deletions included."""
    rec, schema = table.record(), table.schema()
    widened = table.schema(0) != schema
    groups: dict[tuple, list[str]] = {}
    for p in rec["parts"]:
        conditions = []
        if isinstance(p, dict):
            w = p["where"]
            conditions.append(f"`{w['column']}` IN ({', '.join(_literal(v) for v in w['in'])})" if "in" in w
                              else f"`{w['column']}` <= {_literal(w['max'])}")
        for d in rec["deletes"]:
            if part_key(p) in {part_key(x) for x in d.get("applies_to", rec["parts"])}:
                conditions.append(_kept_sql(table, d))
        folder, _, name = table._abs(p).rpartition("/")
        # Folders written before a column was added do not have it.
        stored = tuple(table.spark.read.parquet(table._abs(p)).columns) if widened else tuple(schema.fieldNames())
        groups.setdefault((folder, stored, *conditions), []).append(name)
    sources = []
    for (folder, stored, *conditions), names in groups.items():
        path = f"{folder}/{names[0]}" if len(names) == 1 else f"{folder}/{{{','.join(names)}}}"
        where = f" WHERE {' AND '.join(conditions)}" if conditions else ""
        cols = ", ".join(f"`{f.name}`" if f.name in stored else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in schema.fields)
        sources.append(f"SELECT {cols} FROM parquet.`{path}` AS t{where}")
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    return " UNION ALL ".join(sources) or f"SELECT {empty} WHERE false"


def _kept_sql(table: VersionedTable, deletes: dict) -> str:
    """The condition that a row is not in a deletion set; NULL keys always stay."""
    column = f"t.`{deletes['column']}`"
    if "values" in deletes:
        return f"({column} IS NULL OR {column} NOT IN ({', '.join(_literal(v) for v in deletes['values'])}))"
    return (f"NOT EXISTS (SELECT 1 FROM parquet.`{table.root}/{deletes['keys']}` AS d "
            f"WHERE d.key <= {_literal(deletes['key_max'])} AND d.key = {column})")


def _literal(v) -> str:
    return str(int(v)) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"


def drop(spark: SparkSession, name: str, table: VersionedTable | None = None, purge: bool = False) -> None:
    """Remove the name if bound; with purge, the table's data and history too."""
    spark.sql(f"DROP VIEW IF EXISTS {_quote(name)}")
    if "." not in name:
        spark.catalog.dropTempView(name)
    if purge and table is not None:
        table.purge()


def read_name(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(_quote(name))
