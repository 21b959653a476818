"""Row-level changes to versioned tables, in two styles.

Statement style (one version per statement, like SQL INSERT / UPDATE /
DELETE) and rewrite style (one DataFrame plan, one new version) give different
answers on NULLs and unmapped values; both are kept:

* ``update_where`` keeps a row whose condition is false or NULL, while
  ``recode_rewrite`` sets every unmapped value (and NULL) to NULL;
* ``delete_keys`` / ``delete_where`` keep rows whose key is NULL, while
  ``exclude_rewrite`` (a chain of ``!=`` filters) drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.columns import recode, update_value
from telemetra.sources.versioned import VersionedTable


def insert_rows(table: VersionedTable, rows: DataFrame) -> int:
    """INSERT INTO ... by column name: appends rows as one new version.
    Names and types are checked before anything is written."""
    return table.append(rows, operation="insert")


def literal_rows(table: VersionedTable, columns: list[str], rows: list[tuple]) -> DataFrame:
    """Tuples as rows of a table: columns names their values, and the table's other columns are NULL."""
    schema = table.schema()
    given = table.spark.createDataFrame(rows, T.StructType([schema[c] for c in columns]))
    return given.select([F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def stamp_missing(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """NULL timestamps become the query's start time (one value per query)."""
    return df.withColumn(column, F.coalesce(F.col(column), F.current_timestamp()))


def insert_union_rewrite(table: VersionedTable, rows: DataFrame) -> int:
    """Union rows onto the table by position and write the result once."""
    current = table.read()
    return table.overwrite(current.union(rows), operation="insert_rewrite", by_name=False)


def update_where(table: VersionedTable, where: Column, assignments: dict[str, Column]) -> int:
    """UPDATE ... SET ... WHERE: every assignment sees the old row; rows where
    the condition is false or NULL keep their values. One new version, written
    as a full rewrite."""
    df = table.read()
    changed = df.withColumns({c: update_value(c, where, v) for c, v in assignments.items()})
    return table.overwrite(changed, operation="update")


def update_equal(table: VersionedTable, column: str, value, assignments: dict[str, Column]) -> int:
    """UPDATE ... SET ... WHERE column = value, writing only the matching rows.

    The changed rows go to a new data folder and their old copies are hidden
    by an inline deletion set, so the cost follows the rows changed, not the
    table size. NULL never equals the value, so NULL rows are untouched."""
    df = table.read()
    matching = df.where(F.col(column) == F.lit(value))
    changed = matching.withColumns(assignments)
    return table.replace_matching(column, [value], changed, operation="update")


def update_equal_steps(table: VersionedTable, column: str, steps: list[tuple]) -> list[int]:
    """A sequence of UPDATE ... SET column = new WHERE column = old, one
    version per statement, in order.

    When no statement's new value is matched by a later statement, all
    changed rows come from one pass over the table, written once and
    committed as one version per statement; otherwise the statements run
    one after another."""
    olds = [old for old, _ in steps]
    interacting = any(new == later for i, (_, new) in enumerate(steps) for later in olds[i + 1:])
    if interacting or len(set(olds)) != len(olds):
        return [update_equal(table, column, old, {column: F.lit(new)}) for old, new in steps]
    df = table.read()
    c = F.col(column)
    step = None
    value = None
    for i, (old, new) in enumerate(steps, start=1):
        step = F.when(c == F.lit(old), F.lit(i)) if step is None else step.when(c == F.lit(old), F.lit(i))
        value = F.when(c == F.lit(old), F.lit(new)) if value is None else value.when(c == F.lit(old), F.lit(new))
    changed = df.where(c.isin(olds)).withColumn("__step", step).withColumn(column, value)
    return table.replace_matching_steps(column, olds, changed, "__step", operation="update")


def recode_rewrite(table: VersionedTable, column: str, mapping: dict) -> int:
    """Replace a column by a CASE with no ELSE; unmapped values become NULL."""
    df = table.read()
    return table.overwrite(df.withColumn(column, recode(column, mapping)), operation="recode")


def delete_where(table: VersionedTable, where: Column) -> int:
    """DELETE ... WHERE: removes rows where the condition is true; rows where
    it is false or NULL stay. One new version."""
    df = table.read()
    return table.overwrite(df.where(~F.coalesce(where, F.lit(False))), operation="delete")


def delete_keys(table: VersionedTable, keys: DataFrame, column: str, key_col: str) -> list[int]:
    """One DELETE per distinct non-NULL key, ascending, one version each."""
    return table.delete_keys(keys, column, key_col)


def exclude_rewrite(table: VersionedTable, column: str, keys: DataFrame, key_col: str) -> int:
    """Keep rows whose column is not NULL and differs from every non-NULL key;
    written once. The keys are joined (anti join), so any number of keys works;
    Spark broadcasts them when their measured size is small."""
    df = table.read()
    k = keys.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias("__k")).distinct()
    kept = df.where(F.col(column).isNotNull()).join(k, F.col(column) == F.col("__k"), "left_anti")
    return table.overwrite(kept, operation="exclude")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest order_col; rows tied there
    go to the greatest row value, so the pick is deterministic. An aggregate
    (max_by), so a key repeated many times is reduced before the shuffle."""
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*rest)
    picked = df.groupBy(*keys).agg(F.max_by(row, F.struct(F.col(order_col), row)).alias("__r"))
    return picked.select(*keys, *[F.col("__r").getField(c).alias(c) for c in rest]).select(df.columns)


def merge_upsert(table: VersionedTable, source: DataFrame, keys: list[str], order_col: str
                 ) -> tuple[int, DataFrame]:
    """Upsert source rows by key; returns (new version, rejected source rows).

    Source rows with a NULL key part are rejected. A key repeated in the source
    keeps its row with the greatest order_col. Every target row whose key
    matches is replaced (all its copies become the one source row); unmatched
    source rows are inserted once; other target rows stay, repeats included.
    Running the same merge twice gives the same table.
    """
    has_key = None
    for k in keys:
        c = F.col(k).isNotNull()
        has_key = c if has_key is None else (has_key & c)
    rejected = source.where(~has_key)
    chosen = latest_per_key(source.where(has_key), keys, order_col).drop(order_col)
    target = table.read()
    kept = target.join(chosen.select(keys), on=keys, how="left_anti")
    merged = kept.unionByName(chosen.select(target.columns))
    return table.overwrite(merged, operation="merge"), rejected


def bag_diff(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose count differs between two bags (NULL equal to NULL), with
    change 'removed' or 'added' and the number of copies. One shuffle: both
    sides are tagged +1/-1, unioned and summed per row value."""
    return net_diff(before.select(*columns, F.lit(-1).alias("change")).unionByName(
        after.select(*columns, F.lit(1).alias("change"))))


def net_diff(signed: DataFrame) -> DataFrame:
    """What signed rows (change 1 or -1) amount to: each row value that came or
    went on the whole, with change 'removed' or 'added' and the number of copies."""
    columns = [c for c in signed.columns if c != "change"]
    net = signed.groupBy(*columns).agg(F.sum("change").alias("__net")).where("__net != 0")
    return net.select(
        *columns,
        F.when(F.col("__net") < 0, F.lit("removed")).otherwise(F.lit("added")).alias("change"),
        F.abs(F.col("__net")).cast("bigint").alias("copies"),
    )
