"""Order-dependent steps without single-task windows.

A window with no partition key, or partitioned by a key that holds a large
share of the rows, runs in one task.  Three helpers avoid that:

* ``global_index``: the 1-based position of every row in a total order.
* ``previous_in_group``: per group, each row's predecessor in a given order
  (a ``lag`` over an ordered group).
* ``greatest_before``: per group, the greatest value among the rows before each.

All sort once with range partitioning, which splits even a single hot key
across many partitions on its secondary sort columns.  Work inside a partition
is an ordinary window whose groups are bounded by the partition size; the
carry-over between partitions is a tiny per-partition boundary table (one row
per partition), broadcast back.  The sorted rows are written once with
their partition number and read from there by both branches: sorted twice, the rows
could be cut into partitions at different places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsync.sinks import stage


def _sorted_with_pid(df: DataFrame, order: list[Column]) -> DataFrame:
    cut = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    return stage(cut, "sorted")


def global_index(df: DataFrame, order: list[Column], name: str = "idx") -> DataFrame:
    """Adds ``name``: the row's 1-based position in ``order`` (which must be total)."""
    s = _sorted_with_pid(df, order)
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w_all), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_pid").orderBy(*order)
    return (s.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.row_number().over(w)).cast("bigint"))
            .drop("_pid", "_off"))


def previous_in_group(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                      prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<v>`` for each value column: the previous row's value in the
    group ``keys`` by ``order`` (null for a group's first row)."""
    full = [F.col(k) for k in keys] + order
    s = _sorted_with_pid(df, full)
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = s
    for v in values:
        local = local.withColumn(prefix + v, F.lag(v).over(w))
    local = local.withColumn("_first_in_part", F.row_number().over(w) == 1)
    # The last row of every non-empty partition, and for each partition the last
    # row of the nearest earlier non-empty one.
    last = (s.groupBy("_pid")
            .agg(F.max_by(F.struct(*[F.col(k) for k in keys], *[F.col(v) for v in values]),
                          F.struct(*full)).alias("_last")))
    carry = last.select(F.col("_pid"), F.lag("_last").over(Window.orderBy("_pid")).alias("_carry"))
    j = local.join(F.broadcast(carry), "_pid", "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"_carry.{k}").eqNullSafe(F.col(k))
    from_carry = F.col("_first_in_part") & F.col("_carry").isNotNull() & same_key
    for v in values:
        j = j.withColumn(prefix + v, F.when(from_carry, F.col(f"_carry.{v}")).otherwise(F.col(prefix + v)))
    has_prev = (~F.col("_first_in_part")) | from_carry
    return j.withColumn("_has_prev", has_prev).drop("_pid", "_carry", "_first_in_part")


def greatest_before(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among the earlier rows of the group ``keys`` by
    ``order`` (null for a group's first row)."""
    s = _sorted_with_pid(df, [F.col(k) for k in keys] + order)
    before = (Window.unboundedPreceding, -1)
    local = s.withColumn("_group", F.struct(*keys)).withColumn(
        "_own", F.max(value).over(Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(*before)))
    # Only a partition's first group can have begun in earlier ones, where it was the last.
    each = s.groupBy("_pid", F.struct(*keys).alias("_group")).agg(F.max(value).alias("_most"))
    ends = each.groupBy("_pid").agg(F.min("_group").alias("opens"), F.max("_group").alias("closes"), F.max_by("_most", "_group").alias("_most"))
    events = (ends.select("_pid", F.col("closes").alias("_group"), F.lit(1).alias("_end"), "_most")
              .unionByName(ends.select("_pid", F.col("opens").alias("_group"), F.lit(0).alias("_end")), allowMissingColumns=True))
    carried = (events.withColumn("_carry", F.max("_most").over(Window.partitionBy("_group").orderBy("_pid", "_end").rowsBetween(*before)))
               .filter("_end = 0").select("_pid", F.col("_group").alias("_opens"), "_carry"))
    return (local.join(F.broadcast(carried), "_pid", "left")
            .withColumn(name, F.when(F.col("_group") == F.col("_opens"), F.greatest("_own", "_carry")).otherwise(F.col("_own")))
            .drop("_pid", "_group", "_own", "_opens", "_carry"))
