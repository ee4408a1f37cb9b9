"""Row numbers within a group that stay balanced when one group holds a large share of rows.

A window ``row_number() over (partition by g order by o)`` sends every row of a group to one
task. Here the rows are range-partitioned on ``(g, o)`` instead, so a hot group is spread over
several tasks, each sorted locally. A small table of (group, partition) counts then gives every
partition the number of the group's rows that precede it, and each row adds its position inside
the partition. The placed rows are checkpointed once, so counts and rows come from one
evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchwell.operators.joins import fits, lookup_join
from patchwell.session import checkpoint_dir


def row_number_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      out_col: str = "row_number", partitions: int | None = None,
                      max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add ``out_col``: 1, 2, ... in ``order_cols`` order within each group.

    ``order_cols`` must make the order total within a group (end with a unique column) so the
    numbering is deterministic and identical on recomputation.
    """
    keys = [*group_cols, *order_cols]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Positions are only meaningful for one evaluation of the placement, and both the counts
    # and the rows below read it; so it is written once to the shared checkpoint folder (which
    # also survives the loss of an executor) and both read the stored copy.
    checkpoint_dir(df.sparkSession)
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = placed.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first_pos"))
    # One row per (group, partition): a hot group adds at most one row per partition.
    before = Window.partitionBy(*group_cols).orderBy("_part")
    spans = spans.select(
        *group_cols, "_part", "_first_pos",
        (F.sum("_rows").over(before) - F.col("_rows")).alias("_offset"),
    )
    joined = lookup_join(placed, spans, [*group_cols, "_part"], "inner",
                         fits(spans, max_broadcast_rows))
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("int").alias(out_col),
    )


def number_batch_rows(batch: DataFrame, order_by: Sequence[str], out_col: str = "line_no",
                      max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Number a batch's rows 1, 2, ... in ``order_by`` order (which must end in a unique column).

    The rows are range-partitioned on the order, so the numbering never gathers the batch in one
    task; partitions take their offsets from a table of per-partition counts.
    """
    return row_number_within(batch, [], order_by, out_col, max_broadcast_rows=max_broadcast_rows)
