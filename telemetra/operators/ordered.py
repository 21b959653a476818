"""Order-dependent operators on per-key time series, safe under key skew.

A window partitioned by key alone sends all rows of a hot key (a gateway
sending a tenth of all readings) to one task. These operators instead
partition by (key, time bucket):

* ``asof`` finds, for each left row, the nearest right row of its key before
  or after it. Inside a bucket a running ``last(..., ignorenulls)`` window
  does it; a left row whose bucket holds no match falls back to the nearest
  earlier (or later) bucket, found on a small table of one row per
  (key, bucket).
* ``previous_values`` is the one-table case (fill forward, previous
  timestamp): a dense-rank window with a range frame inside each bucket, and
  the same small per-bucket table for bucket edges, with one large shuffle.
* ``trailing_stats`` computes sliding-window sums and counts from running sums
  inside each bucket, so the work is linear in the rows of a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR_MICROS = 3_600_000_000


def micros_bucket(ts: Column, bucket_micros: int) -> Column:
    m = F.unix_micros(ts)
    return ((m - F.pmod(m, F.lit(bucket_micros))) / F.lit(bucket_micros)).cast("long")


def asof(left: DataFrame, right: DataFrame, key: str, left_order: Column, right_order: Column,
         left_bucket: Column, right_bucket: Column, values: list[str],
         direction: str = "backward", inclusive: bool = False,
         prefix: str = "asof_") -> DataFrame:
    """Left rows with the values of the nearest right row of the same key.

    backward: the right row with the greatest order < (or <= when inclusive)
    the left row's; forward: the least order > (or >=). Each value column is
    taken from the nearest right row where that value is not NULL. The right
    side should have one row per (key, order); the buckets must be a
    non-decreasing function of the order. Output columns: left's, plus
    ``prefix + value`` for each value.
    """
    return asof_many(left, right, key, left_order, right_order, left_bucket, right_bucket, values,
                     [(direction, inclusive, prefix)])


def asof_many(left: DataFrame, right: DataFrame, key: str, left_order: Column, right_order: Column,
              left_bucket: Column, right_bucket: Column, values: list[str],
              lookups: list[tuple[str, bool, str]]) -> DataFrame:
    """Several as-of lookups (direction, inclusive, prefix) over one union of
    left and right rows, so the large shuffle happens once."""
    for direction, _, _ in lookups:
        if direction not in ("backward", "forward"):
            raise ValueError("direction is 'backward' or 'forward'")
    lcols = left.columns
    # Per lookup, a side marker: at equal order, a right row that may match
    # must come before the left row in scan order.
    sides = [((1, 0) if inclusive else (0, 1)) for _, inclusive, _ in lookups]
    l = left.select(
        F.col(key).alias("__k"), left_order.alias("__o"), left_bucket.alias("__b"), F.lit(True).alias("__is_l"),
        *[F.lit(ls).alias(f"__s{i}") for i, (ls, _) in enumerate(sides)],
        F.struct(*[F.col(c) for c in lcols]).alias("__l"),
        *[F.lit(None).cast(right.schema[v].dataType).alias(f"__v_{v}") for v in values],
    )
    r = right.select(
        F.col(key).alias("__k"), right_order.alias("__o"), right_bucket.alias("__b"), F.lit(False).alias("__is_l"),
        *[F.lit(rs).alias(f"__s{i}") for i, (_, rs) in enumerate(sides)],
        F.lit(None).cast(l.schema["__l"].dataType).alias("__l"),
        *[F.col(v).alias(f"__v_{v}") for v in values],
    )
    u = l.unionByName(r)
    scans = []
    for i, (direction, _, prefix) in enumerate(lookups):
        o = F.col("__o").asc() if direction == "backward" else F.col("__o").desc()
        w = Window.partitionBy("__k", "__b").orderBy(o, F.col(f"__s{i}").asc()) \
            .rowsBetween(Window.unboundedPreceding, 0)
        scans += [F.last(f"__v_{v}", ignorenulls=True).over(w).alias(f"__in{i}_{v}") for v in values]
    scanned = u.select("__k", "__b", "__is_l", "__l", *scans).where(F.col("__is_l"))

    # Nearest values from other buckets: one row per (key, bucket).
    aggs = []
    for i, (direction, _, _) in enumerate(lookups):
        pick = F.max_by if direction == "backward" else F.min_by
        aggs += [pick(F.col(v), F.when(F.col(v).isNotNull(), right_order)).alias(f"__v{i}_{v}") for v in values]
    per_bucket = right.groupBy(F.col(key).alias("__k"), right_bucket.alias("__b")).agg(*aggs) \
        .withColumn("__s", F.lit(1))
    left_buckets = left.select(F.col(key).alias("__k"), left_bucket.alias("__b")).distinct().select(
        "__k", "__b", *[F.lit(None).cast(right.schema[v].dataType).alias(f"__v{i}_{v}")
                        for i in range(len(lookups)) for v in values], F.lit(0).alias("__s"))
    bu = per_bucket.unionByName(left_buckets)
    fb = []
    for i, (direction, _, _) in enumerate(lookups):
        border = F.col("__b").asc() if direction == "backward" else F.col("__b").desc()
        # Frames end one row before the current one; at equal bucket the left
        # marker sorts first, so only other buckets are seen.
        wb = Window.partitionBy("__k").orderBy(border, F.col("__s").asc()).rowsBetween(Window.unboundedPreceding, -1)
        fb += [F.last(f"__v{i}_{v}", ignorenulls=True).over(wb).alias(f"__fb{i}_{v}") for v in values]
    fallback = bu.select("__k", "__b", "__s", *fb).where(F.col("__s") == 0).drop("__s")

    joined = scanned.join(fallback, ["__k", "__b"], "left")
    return joined.select(
        *[F.col("__l").getField(c).alias(c) for c in lcols],
        *[F.coalesce(F.col(f"__in{i}_{v}"), F.col(f"__fb{i}_{v}")).alias(prefix + v)
          for i, (_, _, prefix) in enumerate(lookups) for v in values],
    )


def trailing_stats(df: DataFrame, key: str, ts: str, value: str, width_micros: int) -> DataFrame:
    """Each row with sum and count of non-NULL integer `value` over rows of the
    same key whose ts lies in (ts - width, ts], peers and repeats included.

    A value is added at its time and taken off one width later, so running sums
    give every window in one pass. They run inside (key, bucket) partitions of
    one width; what a bucket hands on to the next is its total, one row each."""
    m = F.unix_micros(F.col(ts))
    one = F.when(F.col(value).isNotNull(), 1).otherwise(0)
    rows = df.withColumns({"__m": m, "__b": micros_bucket(F.col(ts), width_micros), "__v": F.col(value), "__n": one,
                           "__own": F.lit(True)})
    off = rows.select(key, (F.col("__m") + width_micros).alias("__m"), (F.col("__b") + 1).alias("__b"),
                      (-F.col("__v")).alias("__v"), (-F.col("__n")).alias("__n"))
    carried = rows.groupBy(key, "__b").agg(F.sum("__v").alias("__v"), F.sum("__n").alias("__n")).select(
        key, ((F.col("__b") + 1) * width_micros - 1).alias("__m"), (F.col("__b") + 1).alias("__b"), "__v", "__n")
    events = rows.unionByName(off, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    w = Window.partitionBy(key, "__b").orderBy("__m")
    out = events.withColumn("__sum", F.sum("__v").over(w)).withColumn("__cnt", F.sum("__n").over(w)).where("__own")
    return out.withColumn("__sum", F.when(F.col("__cnt") > 0, F.col("__sum"))).drop("__m", "__b", "__v", "__n", "__own")


def previous_values(df: DataFrame, key: str, order: list[str], values: list[str], bucket: Column,
                    prefix: str = "prev_") -> DataFrame:
    """Each row of df with, per value column, the value of the latest strictly
    earlier row of the same key (by the order columns) where it is not NULL.
    Rows tied on every order column do not see each other.

    Within a (key, bucket) partition a dense rank over the order gives tied
    rows one number, and a range frame ending one number before the row's own
    reads only earlier rows. A row whose bucket has no earlier value falls
    back to the last value of the nearest earlier bucket, taken from a table
    of one row per (key, bucket). The bucket must not decrease with the order."""
    b = df.withColumn("__b", bucket)
    w = Window.partitionBy(key, "__b").orderBy(*order)
    ranked = b.withColumn("__g", F.dense_rank().over(w))
    earlier = Window.partitionBy(key, "__b").orderBy("__g").rangeBetween(Window.unboundedPreceding, -1)
    scanned = ranked.select("*", *[F.last(v, ignorenulls=True).over(earlier).alias(f"__in_{v}") for v in values])
    ordkey = F.struct(*order)
    per_bucket = b.groupBy(key, "__b").agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), ordkey)).alias(f"__last_{v}") for v in values])
    wb = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    fallback = per_bucket.select(
        key, "__b", *[F.last(f"__last_{v}", ignorenulls=True).over(wb).alias(f"__fb_{v}") for v in values])
    out = scanned.join(fallback, [key, "__b"], "left")
    return out.select(*df.columns, *[F.coalesce(f"__in_{v}", f"__fb_{v}").alias(prefix + v) for v in values])
