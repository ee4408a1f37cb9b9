"""The corpus pipeline on made-up tables: each stage's decisions take effect."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_stages_drop_what_they_should(spark):
    rng, folder = random.Random(8), tempfile.mkdtemp(prefix="corpus-")
    text = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n))
    item, copy = text(30), text(80)
    docs = [(i, text(60) + (" vile scum" if i < 10 else ""), "en", f"s{i % 2}") for i in range(60)]
    docs += [(100, copy, "en", "s0"), (101, copy, "en", "s1"), (102, copy + " more", "en", None),
             (103, f"{text(20)} {item} {text(20)}", "en", "s1"), (104, None, None, None), (105, "", "en", "s0")]
    tables = {"documents": spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": spark.createDataFrame([(i, 1, int(i < 10)) for i in range(60)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        left.append({r["doc_id"] for r in kept.collect()})
    everything = {d[0] for d in docs}
    assert left == [everything - set(range(10)), everything - set(range(10)) - {101, 102},
                    everything - set(range(10)) - {101, 102, 103}]
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*tables["documents"].columns, "shard"]
    assert {r["doc_id"] for r in out.collect()} <= left[-1]
