"""Mixing sources to target weights.

The words of each source form one stream that is packed into blocks of fixed length. Every output
shard draws its number of blocks per source from a multinomial over what the sources still owe.
A source's slots take its blocks in the order of a pseudorandom permutation, a new one for each
pass over the source, so that no block is used twice before all have been used once.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from patchwell.llm.numbering import with_running_total
from patchwell.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
#: Blocks of an output shard: about 17 million words, so that even a large mix has few enough shards to draw at once.
SHARD_BLOCKS = 1 << 16
MOST_REPEATS = 3


def targets(sizes: dict[str | None, int], most_repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words wanted of each source: weights 1, 2, 3, repeating in code point order, null last.

    Together the targets make up all words. A source gives at most ``most_repeats`` times its size;
    what is above is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    wanted: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), list(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most_repeats * sizes[s]]
        if not full:
            return wanted | {s: unit * weight[s] for s in open_}
        for s in full:
            wanted[s] = float(most_repeats * sizes[s])
            left -= wanted[s]
            open_.remove(s)
    return wanted


def draw_shards(quota: np.ndarray, shard_blocks: int, seed: int) -> np.ndarray:
    """Blocks per output shard and source; the columns add up to ``quota``."""
    rng, left, shards = np.random.default_rng(seed), quota.astype(np.int64), []
    while left.sum():
        counts, need = np.zeros_like(left), min(shard_blocks, int(left.sum()))
        while need:
            open_ = left - counts
            more = np.minimum(rng.multinomial(need, open_ / open_.sum()), open_)
            counts, need = counts + more, need - int(more.sum())
        shards.append(counts)
        left = left - counts
    return np.array(shards, dtype=np.int64).reshape(len(shards), len(quota))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of ``range(count)`` sends ``index``.

    A four-round Feistel network permutes the next even power of two; values outside the range
    walk on until they are inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(count, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    limit, key = count.astype(np.uint64), key.astype(np.uint64)
    while len(todo):
        h, m, x, k = half[todo], mask[todo], out[todo], key[todo]
        left, right = x >> h, x & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= limit[todo]]
    return out.astype(np.int64)


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
        seed: int = 7) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id, size, source_size, target, taken`` and ``pieces``: word ranges of the row with
    the number of times each is used. Rows without words are kept and give nothing. A null source
    is a source. The sources are few enough to list; everything else may be of any size. The mix
    depends on the rows alone, not on how they are stored or partitioned.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("place"))
                  .withColumn("row_no", F.monotonically_increasing_id()))
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = targets(sizes)
    names = list(wanted)
    blocks = np.array([-(-sizes[s] // block_words) for s in names], dtype=np.int64)
    quota = np.array([round(wanted[s] * b / sizes[s]) if b else 0 for s, b in zip(names, blocks)], dtype=np.int64)
    drawn = draw_shards(quota, shard_blocks, seed)
    first = np.cumsum(drawn, axis=0) - drawn

    sources = spark.createDataFrame(
        [(i, s, sizes[s], wanted[s]) for i, s in enumerate(names)],
        "source_no int, _source string, source_size long, target double")
    rows = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["_source"])).drop("_source", "source")
    rows = with_running_total(rows, "source_no", F.col("size"), ["place", "row_no"], "start").drop("place")

    @F.pandas_udf(LongType())
    def block_of(source_no: pd.Series, slot: pd.Series) -> pd.Series:
        count = blocks[source_no]
        turn = slot.to_numpy() // count
        key = (source_no.to_numpy().astype(np.int64) * 1_000_003 + turn) * 8191 + seed
        return pd.Series(permuted(slot.to_numpy() % count, count, key))

    shards = [(k, i, int(first[k, i]), int(n)) for k, row in enumerate(drawn) for i, n in enumerate(row) if n]
    slots = spark.createDataFrame(shards, "shard int, source_no int, first long, n long").select(
        "shard", "source_no", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
    uses = slots.select("source_no", block_of("source_no", "slot").alias("block")) \
        .groupBy("source_no", "block").agg(F.count("*").alias("times"))

    end, width = F.col("start") + F.col("size"), F.lit(block_words)
    parts = rows.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / width), F.floor((end - 1) / width)))))
    piece = F.struct(
        (F.greatest("start", F.col("block") * width) - F.col("start")).alias("begin"),
        (F.least(end, (F.col("block") + 1) * width) - F.col("start")).alias("end"),
        F.coalesce("times", F.lit(0)).alias("times"))
    taken = F.coalesce(F.sum((piece["end"] - piece["begin"]) * piece["times"]), F.lit(0))
    return parts.join(uses, ["source_no", "block"], "left") \
        .groupBy("row_no", "doc_id", "size", "source_size", "target") \
        .agg(taken.alias("taken"), F.array_sort(F.collect_list(F.when(F.col("times") > 0, piece))).alias("pieces")) \
        .drop("row_no")


@F.udf(StringType())
def _words_between(text, ranges):
    """The parts of ``text`` that hold the given word ranges, joined by line breaks."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in ranges)


def mixed_documents(docs: DataFrame, **options: int) -> DataFrame:
    """The mix as documents: a row for each pass over a text, cut to the words which that pass uses.

    ``doc_id`` must be unique in ``docs``. Documents of which nothing is taken are left out, a
    document taken twice is there twice. Columns and their order stay.
    """
    used = mix(docs, **options).where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("pieces").alias("_pieces"))
    turns = F.expr("sequence(1, array_max(transform(_pieces, p -> p.times)))")
    rows = docs.join(used, docs["doc_id"] == F.col("_id")).withColumn("_turn", F.explode(turns))
    ranges = F.expr("transform(filter(_pieces, p -> p.times >= _turn), p -> array(p.begin, p.end))")
    whole = F.expr("aggregate(filter(_pieces, p -> p.times >= _turn), 0L, (n, p) -> n + p.end - p.begin) = _size")
    rows = rows.withColumn("_cut", F.when(~whole, _words_between("text", ranges)))
    text = F.coalesce("_cut", "text")
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return rows.withColumns(changed).select(docs.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("pieces")
