"""Near-duplicate documents: the similarity join of texts on runs of five words.

Texts with the same set of runs count as one. Each set gets MinHash signatures in several bands, whose
common length is the longest with which sets of the wanted similarity agree in some band with the
wanted chance. Sets that agree in a band, directly or through others, are then compared exactly, in
tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.llm.hashing import mixed, run_hashes, words
from patchwell.llm.storage import stored
from patchwell.operators.linkage import connected_components

RUN_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
TREES = 16
LONGEST_PREFIX = 16
TILE = 512


def runs(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of five words; of all its words if there are fewer."""
    hashes = words(text)[2]
    return np.unique(run_hashes(hashes, min(RUN_WORDS, len(hashes)))) if len(hashes) else hashes


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix with which sets of this similarity meet in some tree often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def signatures(found: np.ndarray, length: int) -> np.ndarray:
    """One number for each tree: the MinHash prefix of that length."""
    seeds = mixed(np.arange(1, TREES * length + 1, dtype=np.uint64))
    key, factor = seeds.astype(np.uint32)[:, None], (seeds >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    least = np.full(len(seeds), 0xFFFFFFFF, dtype=np.uint32)
    low = found.astype(np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(least, ((low[i:i + 512] ^ key) * factor).min(axis=1), out=least)
    out = np.arange(TREES, dtype=np.uint64)
    for column in least.reshape(TREES, length).T:
        out = mixed(out + column) + np.uint64(1)
    return out.view(np.int64)


def _sketch(length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, trees = [], []
            for text in batch.column("text"):
                found = runs(text.as_py() or b"")
                content.append(int(mixed(found + np.uint64(len(found))).sum().view(np.int64)) if len(found) else None)
                trees.append(signatures(found, length) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content, pa.int64()), pa.array(trees, pa.list_(pa.int64()))],
                ["doc_id", "content", "trees"])
    return sketch


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [runs(t.as_py() or b"").tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "copies", "group", "block", "blocks")), pa.array(found, pa.binary())],
            ["id", "copies", "group", "block", "blocks", "runs"])


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets have at least this Jaccard similarity, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        both = np.array([[sizes[0], common], [common, sizes[1]]])
    else:
        kinds, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = np.bincount(column)[column] > 1
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((len(sets), 4096), dtype=np.float32)
            part[row[a:b], column[a:b] - first] = 1
            both += part @ part.T
        both[np.diag_indices(len(sets))] = sizes
    return both >= similarity * (sizes[:, None] + sizes - both) - 1e-6


def _compare(similarity: float):
    def compare(tile: pa.Table) -> pa.Table:
        """Links of each set to the others of a tile, and the least id that it is linked to through them.

        A tile of two blocks compares sets of different blocks only; those of one block have their own.
        """
        ids, copies, block = (tile.column(c).to_numpy() for c in ("id", "copies", "block"))
        link = similar([np.frombuffer(r, dtype=np.uint64) for r in tile.column("runs").to_pylist()], similarity)
        if tile.column("low")[0].as_py() != tile.column("high")[0].as_py():
            link &= block[:, None] != block
        np.fill_diagonal(link, False)
        least = ids.copy()
        while True:
            new = np.minimum(least, np.where(link, least, np.iinfo(np.int64).max).min(axis=1))
            if (new == least).all():
                break
            least = new
        return pa.table({"id": ids, "links": (link * copies).sum(axis=1).astype(np.int64), "least": least})
    return compare


def classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, links`` for each row of ``docs``.

    ``links`` counts the other rows whose similarity reaches the threshold. Rows that are linked,
    also through others, share a class, named by its least ``doc_id``. Null texts and texts without
    words are linked to nothing. ``doc_id`` must be unique and not null.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = stored(rows.mapInArrow(_sketch(prefix_length(similarity, recall)),
                                      "doc_id long, content long, trees array<long>"))
    contents = stored(sketches.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("trees").alias("trees")))
    met = contents.select("id", F.explode("trees").alias("node"))
    shared = met.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    edges = stored(met.join(shared, "node").select(F.col("id").alias("person_id"), "node"))
    groups = connected_components(edges).toDF("id", "group")

    size = groups.groupBy("group").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / TILE).cast("int")
    members = contents.select("id", "copies").join(groups, "id").join(size, "group").select(
        "id", "copies", "group", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
    sets = members.join(rows.withColumnRenamed("doc_id", "id"), "id").mapInArrow(
        _sets, "id long, copies long, group long, block int, blocks int, runs binary")
    # Every block meets itself and each other block of its group once.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = sets.withColumn("other", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = stored(tiles.groupBy("group", "low", "high").applyInArrow(
        _compare(similarity), "id long, links long, least long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = found.where("links > 0").select(F.col("id").alias("person_id"), F.col("least").alias("node"))
    joined = stored(joined.union(joined.select(F.col("node").alias("person_id"), "node")).distinct())
    named = connected_components(joined).toDF("id", "class_id")

    by_content = contents.select("content", "id", "copies").join(links, "id", "left").join(named, "id", "left").select(
        "content", F.coalesce("class_id", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sketches.select("doc_id", "content").join(by_content, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
