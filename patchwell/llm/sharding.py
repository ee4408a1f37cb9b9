"""Shards of near-equal bytes by Karmarkar-Karp differencing.

A partial partition is a tuple of bin totals. Differencing repeatedly takes the two partial
partitions whose totals are spread widest and adds them in opposite order, largest to smallest.
Groups start as partitions of one full bin. Tasks difference a bounded number of groups each;
what they are left with is differenced again, level by level, until one partition remains.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.llm.numbering import with_running_total
from patchwell.llm.storage import stored

SHARDS = 40
GROUPS_PER_TASK = 20_000
PARTIALS_PER_TASK = 500


def difference(partials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (one row of bin totals each) into one.

    Returns the final bin of every bin of every row, and the totals of the final bins.
    """
    count, bins = partials.shape
    sums = [np.sort(row) for row in partials]
    made: list[tuple[int, int, np.ndarray]] = []
    heap = [(int(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        order = np.argsort(total, kind="stable")
        sums[a] = sums[b] = None
        sums.append(total[order])
        made.append((a, b, order))
        heapq.heappush(heap, (int(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    root = len(sums) - 1
    labels: dict[int, np.ndarray] = {root: np.arange(bins)}
    for node in range(root, count - 1, -1):
        a, b, order = made[node - count]
        label = np.empty(bins, dtype=np.int64)
        label[order] = labels.pop(node)
        labels[a], labels[b] = label, label[::-1]
    final = np.empty((count, bins), dtype=np.int64)
    for i in range(count):
        final[i, np.argsort(partials[i], kind="stable")] = labels[i]
    return final, sums[root]


def assign_groups(groups: DataFrame, key: str, size: str, shards: int = SHARDS,
                  groups_per_task: int = GROUPS_PER_TASK,
                  partials_per_task: int = PARTIALS_PER_TASK) -> DataFrame:
    """``(key, shard)`` for groups with unique, non-null keys; no group is divided."""
    tasks = max(1, -(-groups.count() // groups_per_task))

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([size, key], ascending=False, ignore_index=True)
        start = np.zeros((len(part), shards), dtype=np.int64)
        start[:, -1] = part[size]
        final, _ = difference(start)
        return pd.DataFrame({key: part[key], "node": part["node"], "part": final[:, -1],
                             "bytes": part[size]})

    leaves = stored(groups.select(key, size, F.pmod(F.xxhash64(key), F.lit(tasks)).alias("node"))
                    .groupBy("node").applyInPandas(place, f"{key} long, node long, part long, bytes long"))
    totals = leaves.groupBy("node", "part").agg(F.sum("bytes").alias("bytes"))
    path = None
    while tasks > 1:
        def merge(part: pd.DataFrame) -> pd.DataFrame:
            nodes = np.sort(part["node"].unique())
            start = np.zeros((len(nodes), shards), dtype=np.int64)
            row = np.searchsorted(nodes, part["node"])
            start[row, part["part"]] = part["bytes"]
            final, _ = difference(start)
            return pd.DataFrame({"node": np.repeat(nodes, shards),
                                 "part": np.tile(np.arange(shards), len(nodes)),
                                 "bytes": start.ravel(), "next_part": final.ravel()})

        above = F.floor(F.col("node") / partials_per_task)
        step = stored(totals.groupBy(above.alias("above")).applyInPandas(
            merge, "node long, part long, bytes long, next_part long")
            .withColumn("next_node", above))
        totals = step.groupBy(F.col("next_node").alias("node"), F.col("next_part").alias("part")) \
            .agg(F.sum("bytes").alias("bytes"))
        moves = step.select("node", "part", "next_node", "next_part")
        if path is None:
            path = moves
        else:
            later = moves.toDF("next_node", "next_part", "_node", "_part")
            path = path.join(later, ["next_node", "next_part"]).select(
                "node", "part", F.col("_node").alias("next_node"), F.col("_part").alias("next_part"))
        tasks = -(-tasks // partials_per_task)
    if path is None:
        return leaves.select(key, F.col("part").cast("int").alias("shard"))
    return leaves.join(path, ["node", "part"]).select(key, F.col("next_part").cast("int").alias("shard"))


def text_size(text) -> F.Column:
    """Bytes that a document takes: its UTF-8 text and 16 for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def assign_shards(docs: DataFrame, shards: int = SHARDS, **limits: int) -> DataFrame:
    """All rows and columns of ``docs`` plus ``shard``; equal texts share a shard.

    Null texts count as empty ones. A text whose copies exceed a shard's fair share fills a shard
    of its own. ``docs`` is read twice.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    groups = stored(docs.groupBy(key.alias("text_key")).agg(F.sum(text_size("text")).alias("bytes")))
    placed = assign_groups(groups, "text_key", "bytes", shards, **limits).toDF("_text_key", "_shard")
    return docs.withColumn("_text_key", key).join(placed, "_text_key").drop("_text_key", "shard") \
        .withColumnRenamed("_shard", "shard")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, and its gapless slot there."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = stored(docs.select(
        "doc_id", text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")))
    groups = stored(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")))
    placed = rows.join(assign_groups(groups, "text_key", "bytes"), "text_key")
    return with_running_total(placed, "shard", F.lit(1), ["doc_id", "text_key"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
