"""Repeated passages, near-duplicates and benchmark leaks against brute force, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from patchwell.llm import decontamination, near_duplicates, substring_dedup

DOC = "doc_id long, text string, id string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    shared, long = sentence(rng, 40), sentence(rng, 5000)
    near = sentence(rng, 120).split()
    out: dict[int, str | None] = {i: sentence(rng, 30) + " " + shared + "\n" + sentence(rng, 25) for i in range(6)}
    out |= {10: None, 11: "", 12: " \n\t ", 13: "one", 14: "one", 15: "again " * 70, 16: long, 17: long, 18: long[:9000]}
    out |= {20 + i: " ".join(near[:i * 3] + ["changed"] + near[i * 3 + 1:]) for i in range(8)}
    return out


def windows(text: str | None, n: int) -> list[tuple[str, ...]]:
    words = (text or "").split()
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def test_removed_passages_equal_brute_force(spark, texts):
    seen, expected = set(), {}
    for doc, text in sorted(texts.items()):
        words = (text or "").split()
        covered = set()
        for i, window in enumerate(windows(text, 20)):
            if window in seen:
                covered |= set(range(i, i + 20))
            seen.add(window)
        expected[doc] = len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)
    docs = spark.createDataFrame([(d, t, "other") for d, t in texts.items()], DOC)
    got = {r[0]: tuple(r[1:]) for r in substring_dedup.without_repeats(docs).collect()}
    assert got == expected


def test_links_and_classes_equal_brute_force(spark, texts):
    sets = {d: set(windows(t, min(5, len((t or "").split())))) if (t or "").split() else set() for d, t in texts.items()}
    linked = {d: {e for e in sets if e != d and sets[d] and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])} for d in sets}
    docs = spark.createDataFrame([(d, t, "other") for d, t in texts.items()], DOC)
    got = {r["doc_id"]: r for r in near_duplicates.classes(docs).collect()}
    assert {d: r["links"] for d, r in got.items()} == {d: len(e) for d, e in linked.items()}
    for d, others in linked.items():
        assert got[d]["class_id"] == min([d, *(got[e]["class_id"] for e in others)])


def test_tiles_of_two_blocks_skip_pairs_of_one_block(monkeypatch, spark, texts):
    docs = spark.createDataFrame([(d, t, "other") for d, t in texts.items()], DOC)
    whole = sorted(near_duplicates.classes(docs).collect())
    monkeypatch.setattr(near_duplicates, "TILE", 2)
    assert sorted(near_duplicates.classes(docs).collect()) == whole


def test_edit_distance_on_known_pairs():
    a, b = np.array([[1, 2, 3, 4]] * 3), np.array([[1, 2, 3, 4], [2, 3, 4, 5], [9, 2, 8, 4]])
    assert decontamination.edit_distances(a, b).tolist() == [0, 2, 2]


def test_leaks_with_edits_are_found(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, 12 + i)) for i in range(30)] + [(99, None), (98, "too short")]
    docs, wanted = [(1000, None, ""), (1001, "", ""), (1002, sentence(rng, 400), "")], set()
    for i, text in items[:30]:
        words = text.split()
        for edits in range(3):
            changed = list(words)
            for place in rng.sample(range(len(words)), edits):
                changed[place] = "changed"
            docs.append((i * 3 + edits, f"{sentence(rng, 50)}\n{' '.join(changed)} {sentence(rng, 20)}", ""))
            wanted.add((i * 3 + edits, i))
    found = decontamination.find_items(spark.createDataFrame(docs, DOC), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert got <= wanted and len(got) >= 0.95 * len(wanted)


def test_long_items_are_found_at_the_edit_limit(spark):
    rng = random.Random(7)
    items = [(i, sentence(rng, n)) for i, n in enumerate([100, 200, 300, 400, 500] * 6)]
    docs = []
    for i, text in items:
        words = text.split()
        for place in rng.sample(range(len(words)), len(words) // 5):
            words[place] = "changed"
        docs.append((i, f"{sentence(rng, 50)} {' '.join(words)} {sentence(rng, 20)}", ""))
    found = decontamination.find_items(spark.createDataFrame(docs, DOC), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"], r["begin_word"], r["edits"]) for r in found.collect()}
    assert got == {(i, i, 50, len(text.split()) // 5) for i, text in items}


def test_short_items_are_found_unchanged(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "Paris"), (3, "one two three four five six seven"), (4, "Who wrote\nHamlet?"), (5, " "), (6, "")]
    docs = [(1, "Q: Who wrote  Hamlet? A: he did. Who wrote Hamlet?", ""), (2, "Who wrote Macbeth?", ""), (3, "in Paris", ""),
            (4, "one two three four five six seven", ""), (5, "one two three four five six eight", ""), (6, "wrote Hamlet? Who", "")]
    found = decontamination.find_items(spark.createDataFrame(docs, DOC), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1, 3, 0), (1, 4, 1, 3, 0), (3, 2, 1, 1, 0), (4, 3, 0, 7, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC)
    assert substring_dedup.without_repeats(none).count() == 0
    assert near_duplicates.classes(none).count() == 0
    assert decontamination.find_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
