"""Duplicate finding on small made-up tables: pairs stay linear in a shared value's holders and
address keys group only spelling-level variants."""

from __future__ import annotations

import datetime as dt

from patchwell.operators.linkage import near_duplicate_addresses, possible_duplicate_persons, similar_words
from tests.test_run import ADDR, ATTR

OLD = dt.datetime(2020, 1, 1)


def test_pairs_are_linear_in_holders_and_scored(spark):
    # Made-up people: five share one phone; persons 1 and 6 also share a treatment number.
    persons = spark.createDataFrame(
        [(p, dt.date(1980, 1, 1) if p in (1, 6) else dt.date(1990, p, 1)) for p in range(1, 8)],
        "person_id long, birthdate date")
    attrs = spark.createDataFrame(
        [(p, p, "09100000000", 8, 1, OLD, None, None, 0, None, None, None, f"a{p}") for p in range(1, 6)]
        + [(6, 6, "09199999999", 8, 1, OLD, None, None, 0, None, None, None, "a6")], ATTR)
    ids = spark.createDataFrame(
        [(1, 1, "AB-1", 4, 0), (6, 6, "ab-1 ", 4, 0), (7, 7, "AB-7", 4, 0)],
        "patient_identifier_id long, patient_id long, identifier string, identifier_type int, voided int")
    addrs = spark.createDataFrame([], ADDR)
    pairs = {(r.person_id, r.candidate_person_id): r for r in
             possible_duplicate_persons(persons, attrs, addrs, ids, min_score=0.0).collect()}
    assert set(pairs) == {(1, 2), (1, 3), (1, 4), (1, 5), (1, 6)}
    assert pairs[(1, 6)].same_treatment_number and pairs[(1, 6)].same_birthdate
    assert pairs[(1, 6)].score == 0.5 and pairs[(1, 2)].score == 0.3


def test_address_keys_group_spelling_variants_only(spark):
    texts = ["12 Mill Street", "12 mill st.", " 12  MILL  Street ", "12 Mills Street", "Plot 3, Dock Road"]
    addrs = spark.createDataFrame(
        [(i, i % 2 + 1, 1, None, t, None, None, None, None, 1, OLD, None, None, 0, None, None, f"x{i}")
         for i, t in enumerate(texts)], ADDR)
    rows = near_duplicate_addresses(addrs).collect()
    assert len(rows) == 1
    assert rows[0].address_key == "12 mill st" and rows[0].variants == 3 and rows[0].persons == 2
    assert rows[0].scope == "across persons"


def test_typing_errors_meet_and_short_names_stay_apart(spark):
    # Made-up addresses: each group is one place, written by several people.
    groups = [["14 Tariri Lane", "14 Tarirri Ln.", "14 Tarimi Lane", "14 TARRI LANE, ", "14 tariri  lane"],
              ["14 Nava Lane"], ["14 Naba Lane"], ["15 Tariri Lane"], ["14 Tariri Road"],
              ["улица Ленина 5", "Улица Ленина, 5"], ["شارع النيل 5"], ["-", "..."], [""]]
    texts = [t for g in groups for t in g]
    addrs = spark.createDataFrame(
        [(i, i, 1, None, t, None, None, None, None, 1, OLD, None, None, 0, None, None, f"x{i}")
         for i, t in enumerate(texts)], ADDR)
    got = {r.address_key: r.variants for r in near_duplicate_addresses(addrs).collect()}
    # "tarri" has five letters, too few to be taken for a slip
    assert got == {"14 tarimi ln": 4, "улица ленина 5": 2}


def test_only_words_that_resemble_another_are_indexed(spark):
    words = ["kasilo", "lasilo", "kasil", "marina", "marinas", "adeniyi", "independence"]
    found = similar_words(spark.createDataFrame([(w,) for w in words], "_word string")).collect()
    assert {r["_word"] for r in found} == {"kasilo", "lasilo", "kasil", "marina", "marinas"}
    assert sorted(r["_word"] for r in found if r["text"] == "asilo" and r["place"] == "1") == ["kasilo", "lasilo"]
    assert len(found) < 10
