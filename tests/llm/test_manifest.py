"""The manifest against a plain hash tree built row by row."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from patchwell.llm import merkle_manifest as merkle

DOC = "doc_id long, text string, lang string, source string, n_chars long, leaf string, position string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])


def tree(leaves):
    """Witness steps of each leaf, and the root."""
    steps, nodes = [[] for _ in leaves], [([i], d) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[k:k + 2] for k in range(0, len(nodes), 2)]
        for run in runs:
            for k, (below, _) in enumerate(run):
                for i in below:
                    steps[i].append(("".join(d for _, d in run[:k]), "".join(d for _, d in run[k + 1:])))
        nodes = [(sum((below for below, _ in run), []), h(*[d for _, d in run])) for run in runs]
    return steps, nodes[0][1]


def expected(rows):
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append((row[0] is not None, row[0], leaf(row)))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree([d for *_, d in sorted(by_lang[x])]) for x in langs]
    tops, root = tree([top for _, top in trees])
    return sorted((d, tuple(steps + top_steps), subroot, root)
                  for x, (witnesses, subroot), top_steps in zip(langs, trees, tops)
                  for (*_, d), steps in zip(sorted(by_lang[x]), witnesses))


def found(frame, name="leaf"):
    return sorted((r[name], tuple(map(tuple, r["witness"])), r["subroot"], r["root"]) for r in frame.collect())


def documents(n, langs):
    rows = [(i * 3 % n, f"text {i} ü" if i % 7 else None, langs[i * i % len(langs)], "s" if i % 5 else None, i if i % 4 else None,
             "clash", "clash") for i in range(n)]
    return rows + rows[-1:]


@pytest.fixture(params=[2, 12])
def height(request, monkeypatch):
    monkeypatch.setattr(merkle, "HEIGHT", request.param)
    monkeypatch.setattr(merkle, "BLOCK", 1 << request.param)


@pytest.mark.parametrize("n, langs", [(1, [None]), (4, ["a"]), (77, ["de", "", None, "é", "z", "en", "en", "en"])])
def test_equals_a_plain_tree(spark, height, n, langs):
    rows = documents(n, langs)
    assert found(merkle.manifest(spark.createDataFrame(rows, DOC))) == expected(rows)


def test_later_documents_extend_the_witnesses(spark, height):
    rows = sorted(documents(61, ["a", "a", None, "b"]), key=lambda r: r[0])
    grown = None
    for first, last in ((0, 9), (9, 26), (26, 27), (27, len(rows))):
        docs = spark.createDataFrame(rows[first:last], DOC)
        grown = merkle.append(docs.select("lang", "doc_id", merkle.document_leaf().alias("digest")), grown)
    assert found(merkle.complete(grown), "digest") == expected(rows)


def test_a_changed_document_does_not_fold_to_the_root(spark):
    rows = merkle.manifest(spark.createDataFrame(documents(9, ["a", "b"]), DOC))
    row = rows.select("root", merkle.folded("leaf", "witness").alias("kept"), merkle.folded("root", "witness").alias("changed")).first()
    assert row["kept"] == row["root"] != row["changed"]


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], DOC)).count() == 0
