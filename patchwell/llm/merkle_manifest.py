"""A manifest that proves which documents a dataset holds.

Every document is a leaf of its language's hash tree, and the languages' roots are the leaves of one
more tree. A document's *witness* lists the siblings between its leaf and the root, so anyone with the
root alone can check one document.

Witnesses grow while leaves are appended. Leaves come in blocks of ``BLOCK`` that start at multiples of it;
each block is appended by one task, which keeps the open subtrees and extends the witnesses below them
whenever a sibling is complete. The blocks' roots are then appended in the same way, level by
level. Later documents are appended to a stored manifest by growing only its last, unfinished blocks.

In each level pairs of neighbours are hashed together; a last node without a neighbour is hashed alone.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchwell.llm.storage import stored
from patchwell.operators.joins import fits, lookup_join

HEIGHT = 12
BLOCK = 1 << HEIGHT
#: Witnesses of blocks are sent to all tasks up to this number, and joined by a shuffle beyond it.
BROADCAST_ROWS = 20_000
WITNESS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
GROWN = T.StructType([T.StructField("witness", WITNESS), T.StructField("top", T.StringType()), T.StructField("height", T.IntegerType())])


def leaf_digest(*fields: Column) -> Column:
    """The digest of a record: each field as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def document_leaf() -> Column:
    return leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(witness: Column | str) -> Column:
    """One digest of all siblings in a witness, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grow(digests: list[str]) -> tuple[list[list[tuple[str, str]]], str, int]:
    """Append digests one by one; returns their witnesses, and the digest and height of the whole tree.

    A witness holds one step per level, the sibling before and after the node; one of them, or both, is empty.
    """
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]
    trees: list[tuple[int, int, str]] = []

    def add(height: int, first: int, digest: str, end: int) -> None:
        while trees and trees[-1][0] == height:
            _, start, left = trees.pop()
            for w in witnesses[start:first]:
                w.append(("", digest))
            for w in witnesses[first:end]:
                w.append((left, ""))
            height, first, digest = height + 1, start, _hash(left + digest)
        trees.append((height, first, digest))

    for i, digest in enumerate(digests):
        add(0, i, digest, i + 1)
    while len(trees) > 1:
        height, first, digest = trees.pop()
        for w in witnesses[first:]:
            w.append(("", ""))
        add(height + 1, first, _hash(digest), len(digests))
    return witnesses, trees[0][2], trees[0][0]


def _grow_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    witnesses, top, height = grow(block["digest"].to_pylist())
    ends = [0]
    for w in witnesses:
        ends.append(ends[-1] + len(w))
    steps = pa.StructArray.from_arrays([pa.array([s[k] for w in witnesses for s in w], pa.string()) for k in (0, 1)],
                                       ["before", "after"])
    n = len(block)
    return block.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)) \
        .append_column("top", pa.array([top] * n, pa.string())).append_column("height", pa.array([height] * n, pa.int32()))


def _grown(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree, position, digest`` and more) with ``witness``, ``top`` and ``height`` inside their blocks."""
    return stored(nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
                  .applyInArrow(_grow_block, T.StructType([*nodes.schema.fields, *GROWN.fields])))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, counted from 0 in ``order`` within each ``tree``.

    Rows are dealt by ranges, so that a tree with most of them is still sorted by many tasks.
    """
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    parts = rows.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("tree").orderBy("_part")) - F.col("_rows")
    starts = parts.select("tree", "_part", (before - F.col("_first")).alias("_start"))
    return lookup_join(rows, starts, ["tree", "_part"], "inner", fits(starts, BROADCAST_ROWS)) \
        .withColumn("position", F.col("_at") + F.col("_start")).drop("_part", "_at", "_start")


def append(leaves: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Append ``leaves`` (``lang, doc_id, digest``; more columns pass through) to a manifest.

    Leaves are ordered by ``doc_id`` and, where ids repeat, by digest; null ids come first. They follow all
    leaves of their language in ``earlier``, a stored result of this function with the same columns.
    Complete blocks of ``earlier`` are kept as they are.
    """
    # a null language has a tree of its own, before all others
    rows = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")))
    placed = _placed(rows, ["doc_id", "digest"])
    if earlier is None:
        return _grown(placed)
    sizes = earlier.groupBy("tree").agg((F.max("position") + 1).alias("size"))
    held = earlier.join(sizes, "tree")
    unfinished = F.col("position") >= F.floor(F.col("size") / BLOCK) * BLOCK
    moved = placed.join(sizes, "tree", "left").withColumn("position", F.col("position") + F.coalesce("size", F.lit(0)))
    return held.where(~unfinished).select(earlier.columns).unionByName(
        _grown(held.where(unfinished).select(placed.columns).unionByName(moved.select(placed.columns))))


def _joined(nodes: DataFrame, above: DataFrame, on: list[str]) -> DataFrame:
    """Nodes with their witness extended by that of the block above them."""
    above = above.withColumnRenamed("witness", "_above")
    return lookup_join(nodes, above, on, "inner", fits(above, BROADCAST_ROWS)) \
        .withColumn("witness", F.concat("witness", "_above")).drop("_above")


def complete(grown: DataFrame) -> DataFrame:
    """Rows of ``append`` with whole witnesses, ``subroot`` (of their language) and ``root``."""
    tops = stored(grown.where(F.col("position") % BLOCK == 0)
                  .select("tree", F.floor(F.col("position") / BLOCK).alias("block"), "top", "height"))
    blocks = tops.groupBy("tree").agg(F.count(F.lit(1)).alias("blocks"))
    grown = grown.drop("height")
    if blocks.where("blocks > 1").isEmpty():
        grown = grown.withColumnRenamed("top", "subroot")
        return _joined(grown, _roots(tops.select("tree", F.col("top").alias("digest"))), ["tree"])
    # Below further blocks, a last block that is not full is as high as the others: its top was hashed alone.
    lone = F.array_repeat(F.struct(F.lit("").alias("before"), F.lit("").alias("after")),
                          F.when(F.col("blocks") > 1, HEIGHT - F.col("height")).otherwise(0))
    nodes = tops.join(blocks, "tree").select("tree", F.col("block").alias("position"), lone.alias("lone"), folded("top", lone).alias("digest"))
    above = complete(_grown(nodes)).select("tree", F.col("position").alias("block"), F.concat("lone", "witness").alias("witness"),
                                           "subroot", "root")
    return _joined(grown.drop("top").withColumn("block", F.floor(F.col("position") / BLOCK)), above, ["tree", "block"]).drop("block")


def _roots(subroots: DataFrame) -> DataFrame:
    """``tree, witness, root`` from the tree over the trees' own digests, in order of ``tree``."""
    rows = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    grown = _grown(rows)
    if rows.count() > BLOCK:
        whole = complete(grown).select("name", "witness", F.col("subroot").alias("root"))
    else:
        whole = grown.select("name", "witness", F.col("top").alias("root"))
    return whole.withColumnRenamed("name", "tree")


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, leaf, witness, subroot, root`` of each row of ``docs``, repeated rows included."""
    leaves = docs.select("lang", "doc_id", document_leaf().alias("digest"))
    return complete(append(leaves)).select("doc_id", "lang", F.col("digest").alias("leaf"), "witness", "subroot", "root")
