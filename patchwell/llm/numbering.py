"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def with_running_total(rows: DataFrame, group: str, value: Column, order: list[str], name: str,
                       buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that precede a row in its group.

    Rows of a group are dealt into hash buckets of the first column of ``order``; the totals run
    through the buckets in turn, so that a group holding most rows is still summed by many tasks.
    ``group`` must not be null. ``rows`` is read twice and should be stored if it is costly to make.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets))) \
        .withColumn("_value", value.cast("long"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
    starts = totals.select(group, "_bucket", F.coalesce(F.sum("_sum").over(
        before.partitionBy(group).orderBy("_bucket")), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum("_value").over(
        before.partitionBy(group, "_bucket").orderBy(*order)), F.lit(0))
    return rows.withColumn("_within", within).join(starts, [group, "_bucket"]) \
        .withColumn(name, F.col("_start") + F.col("_within")) \
        .drop("_bucket", "_value", "_start", "_within")
