"""How sources of one language differ in their words.

Tasks count terms with Arrow's own kernels: texts are lower-cased, split, dictionary-encoded and
grouped batch by batch, so that only counts are shuffled. The merged counts become relative
frequencies in whole billionths. Shards of terms then lay them out as columns, one per source, and
add up the distances between all pairs of sources; no shard needs the whole vocabulary.

Terms are runs of ASCII letters and non-ASCII characters. Null texts, languages and sources count as
empty ones. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchwell.llm.storage import stored

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A term must occur in so many documents of its language.
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Bytes of text taken apart at once, and counts kept by a task before it passes them on.
SLICE_BYTES = 1 << 23
COUNTS_HELD = 1 << 20
#: Frequencies per shard, about, when sources are compared.
SHARD_ROWS = 250_000
CELLS = 1 << 22
KEYS = ["lang", "source", "term"]
SUMS = [("occurrences", "sum"), ("documents", "sum")]


def _summed(counts: pa.Table) -> pa.Table:
    summed = counts.group_by(KEYS).aggregate(SUMS)
    return summed.rename_columns([name.removesuffix("_sum") for name in summed.column_names])


def count_slice(batch: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, occurrences, documents`` of some documents.

    The term ``''``, which no text has, stands for the documents themselves.
    """
    row = pa.array(np.arange(batch.num_rows))
    pieces = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), pattern=BETWEEN_TERMS)
    terms, rows = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
    found = pc.not_equal(terms, "")
    codes = terms.filter(found).dictionary_encode()
    each = pa.table({"row": rows.filter(found), "code": codes.indices, "n": pa.array(np.ones(len(codes), dtype=np.int64))}) \
        .group_by(["row", "code"]).aggregate([("n", "sum")])
    marks = pa.table({"row": row.cast(each["row"].type), "term": pa.array([""] * len(row), pa.string()),
                      "n_sum": pa.array(np.zeros(len(row), dtype=np.int64))})
    named = pa.table({"row": each["row"], "term": codes.dictionary.take(each["code"]), "n_sum": each["n_sum"]})
    counted = pa.concat_tables([marks, named])
    return _summed(pa.table({
        "lang": batch["lang"].take(counted["row"]), "source": batch["source"].take(counted["row"]), "term": counted["term"],
        "occurrences": counted["n_sum"], "documents": pa.array(np.ones(len(counted), dtype=np.int64))}))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``SLICE_BYTES`` of text, one row at least."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    rows = 0
    for batch in batches:
        for part in _slices(batch):
            held.append(count_slice(part))
            rows += len(held[-1])
            if rows > COUNTS_HELD:
                held = [_summed(pa.concat_tables(held))]
                rows = len(held[0])
                if rows > COUNTS_HELD // 2:
                    yield from held.pop().combine_chunks().to_batches()
                    rows = 0
    if held:
        yield from _summed(pa.concat_tables(held)).combine_chunks().to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, occurrences, documents``; the term ``''`` counts a group's documents."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = texts.mapInArrow(_count, "lang string, source string, term string, occurrences long, documents long")
    return partial.groupBy(*KEYS).agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def _billionths(count: str, total: str) -> Column:
    """The smoothed relative frequency of ``count`` in ``total`` over a vocabulary of ``kept`` terms."""
    return F.expr(f"1 + (1000000000BD * (coalesce({count}, 0) + 5)) div ({total} + 5 * kept)")


def _distances(shard: pa.Table) -> pa.Table:
    """Over one shard's terms, the sum of ``abs(p - q)`` for each ordered pair of its sources.

    Rows without a term give a source's frequency of terms that it lacks.
    """
    lang = shard["lang"][0].as_py()
    rows = shard.select(["source", "term", "p"]).combine_chunks()
    bare = pc.is_null(rows["term"])
    base = rows.filter(bare).sort_by("source")
    sources, absent = base["source"], base["p"].to_numpy()
    used = rows.filter(pc.invert(bare))
    column = pc.index_in(used["source"], value_set=sources.combine_chunks()).to_numpy()
    codes = used["term"].combine_chunks().dictionary_encode()
    term, p = codes.indices.to_numpy(), used["p"].to_numpy()
    order = np.argsort(term, kind="stable")
    term, column, p = term[order], column[order], p[order]
    n, total = len(sources), np.zeros((len(sources), len(sources)), dtype=np.int64)
    step = max(1, CELLS // n)
    for first in range(0, len(codes.dictionary), step):
        last = min(first + step, len(codes.dictionary))
        a, b = np.searchsorted(term, [first, last])
        cells = np.repeat(absent[:, None], last - first, axis=1)
        cells[column[a:b], term[a:b] - first] = p[a:b]
        for k in range(n):
            total[k] += np.abs(cells - cells[k]).sum(axis=1)
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": total[one, other]})


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others, and by which terms.

    In part ``pair``, ``item`` is another source of the language and ``value`` their distance over all
    terms kept for the language. In part ``term``, ``item`` is one of the ``top_terms`` terms that the source
    uses more often than its language does. Values are in billionths; ties are ranked by ``item``.
    """
    counts = stored(term_counts(docs))
    in_lang = counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("occurrences").alias("in_lang"), F.sum("documents").alias("documents")) \
        .where(F.col("documents") >= least_documents).drop("documents")
    used = stored(counts.drop("documents").join(in_lang, ["lang", "term"]))
    langs = used.groupBy("lang", "term").agg(F.first("in_lang").alias("n")).groupBy("lang") \
        .agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = stored(counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0, ["total", "kept", "lang_total"]))
    shared = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _billionths("occurrences", "total").alias("p"), _billionths("in_lang", "lang_total").alias("q"))

    shards = -(-used.count() // SHARD_ROWS) or 1
    absent = groups.select("lang", "source", F.lit(None).cast("string").alias("term"),
                           F.when(F.col("kept") > 0, _billionths("0", "total")).otherwise(0).cast("long").alias("p"),
                           F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"))
    spread = shared.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"))
    pairs = spread.unionByName(absent).groupBy("lang", "shard") \
        .applyInArrow(_distances, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    terms = shared.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of every source of ``documents``."""
    return audit(spark.read.parquet(f"{tables_dir}/documents.parquet"))
