"""The source audit against counts made text by text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from patchwell.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOC = "doc_id long, text string, lang string, source string, term string, p string"


def expected(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts[lang or "", source or ""].update(TERM.findall(lower))
        documents[lang or ""].update(set(TERM.findall(lower)))
    result = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        whole = sum(groups.values(), Counter())

        def share(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        shares, common = {s: share(c) for s, c in groups.items()}, share(whole)
        for s, p in shares.items():
            parts = {"pair": [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, q in shares.items() if o != s],
                     "term": [(t, p[t] - common[t]) for t in kept if groups[s][t] and p[t] > common[t]]}
            for part, items in parts.items():
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                result += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1) if part == "pair" or i <= top]
    return sorted(result)


@pytest.mark.parametrize("limits", [{}, {"SLICE_BYTES": 40, "COUNTS_HELD": 30, "SHARD_ROWS": 7, "CELLS": 5}])
def test_equals_plain_counts(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(source_audit, name, value)
    vocabulary = ["Haus", "haus", "É", "é", "x1y", "don't", "12", "\x7f", "naïve", "ß", "ZZ", ""]
    rows = [(i, " ".join(vocabulary[i * k % 12] for k in range(i % 17)) if i % 11 else None, ["de", "en", None, ""][i % 4],
             f"s{i % 5}" if i % 13 else None, "clash", "clash") for i in range(150)]
    rows += [(500, "HAUS, " * 3000, "de", "s1", "", ""), (501, "", "xx", "only", "", ""), (502, None, "xx", "other", "", "")]
    got = source_audit.audit(spark.createDataFrame(rows + rows[:9], DOC).repartition(3), least_documents=4, top_terms=3)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows + rows[:9], 4, 3)


def test_empty_table(spark):
    assert source_audit.audit(spark.createDataFrame([], DOC)).count() == 0
