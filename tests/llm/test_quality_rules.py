"""Base rules against plain Python, and the likelihood ratio on texts held out from it."""

from __future__ import annotations

import random
import re
from collections import Counter

from patchwell.llm import quality_rules

DOC = "doc_id long, text string, words string, score string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_measures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a\x0bb\x0cc\rd e", "é# ü*\n\n é# ü*\né# ü*\n", "w " * 8, "w " * 9, "w " * 20_000]
    texts += [rng.choice(" \n").join(rng.choice("ab<|") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(9000)}" for _ in range(40)) + "\n1 2 3 4 5 6 7 8 9\n" * k for k in range(4)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-2:], DOC)
    none = spark.createDataFrame([], "doc_id long")
    got = quality_rules.judge(docs, none).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        assert tuple(r)[1:7] == measures(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert r["kept"] is not r["base_failed"]


def prose(rng, fault):
    """Made-up sentences; with a fault, words carry stray signs as in badly extracted pages."""
    words = ["".join(rng.choice(["ba", "lo", "ri", "ten", "mu"]) for _ in range(rng.randrange(1, 4))) for _ in range(60)]
    return " ".join(w + rng.choice(["***", "%%", "|"]) if fault else w for w in words) + "."


def test_keeps_texts_like_the_trusted_ones(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, fault=i % 5 == 0), None, None) for i in range(2000)]
    trusted = spark.createDataFrame([(i,) for i in range(1000) if i % 5] + [(1,), (None,), (99999,)], "doc_id long")
    docs = spark.createDataFrame(rows, DOC)
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, trusted).collect()}
    unseen = range(1000, 2000)
    assert not any(got[i] for i in unseen if i % 5 == 0)
    assert sum(got[i] for i in unseen if i % 5) >= 0.97 * 800
    again = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs.repartition(5), trusted).collect()}
    assert again == got


def test_empty_table(spark):
    none = spark.createDataFrame([], DOC)
    assert quality_rules.judge(none, none.select("doc_id")).count() == 0
