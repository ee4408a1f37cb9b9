"""The path taken when a batch is too large to broadcast (shuffle joins, NULL keys kept out of
them) gives exactly the rows of the broadcast path."""

from __future__ import annotations

import tempfile

from patchwell.config import RunConfig
from patchwell.operators.classify import classify_batch
from patchwell.operators.resolve import unresolved_art_ids
from patchwell.plans.run import apply_upload_file
from patchwell.sources.tables import read_masters, read_table
from patchwell.sources.upload_lines import load_upload_lines
from tests.conftest import data_dir

SHUFFLE = RunConfig(broadcast_max_rows=0)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_classification_same_on_both_paths(spark):
    tables = data_dir("odd")
    batch = load_upload_lines(read_table(spark, tables, "upload_lines"))
    masters = read_masters(spark, tables)
    expected = classify_batch(batch, masters, RunConfig())
    _same(classify_batch(batch, masters, SHUFFLE), expected)
    ids = read_table(spark, tables, "patient_identifier")
    _same(unresolved_art_ids(batch, ids, SHUFFLE), unresolved_art_ids(batch, ids, RunConfig()))


def test_run_same_on_both_paths(spark):
    tables = data_dir("sf0.01")
    lines = read_table(spark, tables, "upload_lines")
    masters = read_masters(spark, tables)
    runs = [apply_upload_file(spark, lines, 2, masters, cfg, out_dir=tempfile.mkdtemp(prefix="path-"))
            for cfg in (SHUFFLE, RunConfig())]
    for run in runs[:1]:
        _same(run.staging, runs[1].staging)
        _same(run.detail, runs[1].detail)
        for attr in ("attributes", "persons", "addresses"):
            _same(getattr(run.masters, attr), getattr(runs[1].masters, attr))


def test_hot_key_is_split_and_results_unchanged(spark):
    from pyspark.sql import functions as F

    from patchwell.operators.joins import left_lookup

    # 40% of the made-up batch names one key; a tenth has no key at all.
    rows = [(i, 7 if i % 5 < 2 else (None if i % 10 == 9 else i % 500)) for i in range(20000)]
    batch = spark.createDataFrame(rows, "row long, k long")
    lookup = spark.range(0, 500).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = left_lookup(batch, lookup, ["k"], small=False).select("row", "k", "v")
        got = sorted(map(tuple, joined.collect()))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    expected = sorted((r, k, None if k is None else k * 10) for r, k in rows)
    assert got == expected
    assert "skew=true" in plan
