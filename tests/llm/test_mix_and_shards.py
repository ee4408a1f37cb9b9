"""Mixing and sharding on made-up documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from patchwell.llm import mixing, sharding

DOC = "doc_id long, text string, source string, shard string"


def documents(spark, n=300):
    rows = [(i, " ".join(f"w{i}-{k}" for k in range(i % 90)), f"s{i % 4}" if i % 9 else None, "old") for i in range(n)]
    return rows + [(n, None, "s1", "old"), (n + 1, "copy " * 50, "s2", "old"), (n + 2, "copy " * 50, "s2", "old")]


def test_targets_stop_at_three_times_the_size():
    got = mixing.targets({"b": 10, "a": 1000, None: 990})
    assert got["b"] == 30 and abs(sum(got.values()) - 2000) < 1e-6
    assert abs(got[None] / got["a"] - 3) < 1e-9


def test_permutation_hits_every_index_once():
    for count in (1, 2, 7, 1000):
        index = np.arange(count)
        got = mixing.permuted(index, np.full(count, count), np.full(count, 5))
        assert sorted(got) == index.tolist()


def test_mix_takes_its_targets(spark):
    rows = documents(spark)
    docs = spark.createDataFrame(rows, DOC)
    got = mixing.mix(docs, block_words=16).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        source = next(x[2] for x in rows if x[0] == r["doc_id"])
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 32 for s in target)
    again = mixing.mix(docs.orderBy(F.desc("text")).repartition(3), block_words=16).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in got}
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r["doc_id"]] += len(r["text"].split())
    assert words == {r["doc_id"]: r["taken"] for r in got if r["taken"]}


def test_differencing_balances_and_keeps_totals():
    items = np.zeros((200, 5), dtype=np.int64)
    items[:, -1] = np.random.default_rng(1).integers(1, 1000, 200)
    final, totals = sharding.difference(items)
    bins = np.bincount(final[:, -1], items[:, -1], minlength=5)
    assert bins.tolist() == totals.tolist() and totals.max() - totals.min() < 10


def test_equal_texts_share_a_shard(spark):
    rows = documents(spark)
    for limits in ({}, {"groups_per_task": 20, "partials_per_task": 3}):
        got = sharding.assign_shards(spark.createDataFrame(rows, DOC), shards=5, **limits).collect()
        assert len(got) == len(rows)
        by_text, size = defaultdict(set), defaultdict(int)
        for r in got:
            by_text[r["text"] or ""].add(r["shard"])
            size[r["shard"]] += len(r["text"] or "") + 16
        assert all(len(s) == 1 for s in by_text.values())
        assert max(size.values()) - min(size.values()) < 0.02 * max(size.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC)
    assert mixing.mix(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
