"""A whole run over small master tables built by the test (all people and values are made up
for the test), checked against outcomes worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patchwell.config import RunConfig, Status
from patchwell.operators.classify import classify_batch, finalize_statuses
from patchwell.plans.run import run_batch
from patchwell.sources.tables import Masters

CFG = RunConfig(run_ts="2025-06-15 12:00:00")
OLD = dt.datetime(2020, 1, 1)
VOIDED_AT = dt.datetime(2021, 1, 1)
NONE, FID, DONE, SKIP = Status.NONE, Status.FAILED_ID, Status.DONE, Status.SKIPPED

ATTR = ("person_attribute_id long, person_id long, value string, person_attribute_type_id int, "
        "creator int, date_created timestamp_ntz, changed_by int, date_changed timestamp_ntz, "
        "voided int, voided_by int, date_voided timestamp_ntz, void_reason string, uuid string")
ADDR = ("person_address_id long, person_id long, preferred int, address1 string, address2 string, "
        "city_village string, state_province string, country string, postal_code string, creator int, "
        "date_created timestamp_ntz, changed_by int, date_changed timestamp_ntz, voided int, "
        "voided_by int, date_voided timestamp_ntz, uuid string")


def _masters(spark) -> Masters:
    ids = spark.createDataFrame(
        [(1, 1, "PX1", 4, 0), (2, 2, "PX2", 4, 0), (3, 3, "PX3", 4, 1), (4, 4, "PX4", 4, 0),
         (5, 5, "PX5", 4, 0), (6, 6, "PX6", 4, 0), (7, 3, "PX3", 3, 0)],
        "patient_identifier_id long, patient_id long, identifier string, identifier_type int, voided int")
    persons = spark.createDataFrame(
        [(p, dt.date(1960, 1, 1), None, None) for p in (1, 2, 3, 5, 6)],
        "person_id long, birthdate date, changed_by int, date_changed timestamp_ntz")
    attrs = spark.createDataFrame(
        [(10 * p, p, f"0900000000{p}", 8, 7, OLD, None, None, 0, None, None, None, f"attr-{p}")
         for p in (1, 2, 5, 6)]
        + [(11, 1, "0800000000X", 8, 7, OLD, None, None, 1, 7, VOIDED_AT, None, "attr-11"),
           (12, 1, "other", 9, 7, OLD, None, None, 0, None, None, None, "attr-12")], ATTR)
    addrs = spark.createDataFrame(
        [(10 * p, p, 1, None, f"Old Road {p}", "Home City", "Home State", "Home Land", None, 7, OLD,
          None, None, 0, None, None, f"addr-{p}") for p in (1, 2, 5, 6)]
        + [(51, 5, 1, None, "Past Road 5", "Past City", None, None, None, 7, OLD, None, None, 1, 7,
            VOIDED_AT, "addr-51"),
           (52, 5, 1, None, "Older Road 5", "Older City", None, None, None, 7, OLD, None, None, 1, 7,
            VOIDED_AT, "addr-52")], ADDR)
    sites = spark.createDataFrame(
        [(53, "Site", "Site City", "Site State", "Site Land"), (54, "Other", "X", "X", "X")],
        "location_id int, name string, city_village string, state_province string, country string")
    return Masters(ids, persons, attrs, addrs, sites)


def _batch(spark):
    rows = [
        (2, "PX1", "09100000001", "New Road 1", dt.date(1961, 1, 1)),
        (3, "px2 ", "09000000002", " old road 2  ", dt.date(1960, 1, 1)),
        (4, "PX3", "09100000003", "New Road 3", dt.date(1961, 1, 1)),
        (5, "PX4", "", "   ", dt.date(1970, 1, 1)),
        (6, "PX5", "123", "New Road 5", dt.date(2030, 1, 1)),
        (7, "PX6", "09100000006", "A6", dt.date(1961, 1, 1)),
        (8, "PX6", "09200000006", "B6", dt.date(1962, 2, 2)),
        (9, "PX6", None, None, None),
    ]
    return spark.createDataFrame(
        [(1, *r) for r in rows],
        "file_id long, line_no int, art_id string, new_phone string, new_address string, new_birthdate date")


@pytest.fixture(scope="module")
def run(spark):
    return run_batch(_batch(spark), _masters(spark), CFG)


def test_statuses(run):
    got = {r.line_no: (r.phone_status, r.address_status, r.birthdate_status, r.patient_id)
           for r in run.staging.collect()}
    assert got == {
        2: (DONE, DONE, DONE, 1),
        3: (SKIP, SKIP, SKIP, 2),
        4: (FID, FID, FID, None),
        5: (NONE, NONE, Status.PENDING, 4),
        6: (Status.FAILED_LENGTH, DONE, Status.FAILED_FUTURE, 5),
        7: (DONE, DONE, DONE, 6),
        8: (DONE, DONE, DONE, 6),
        9: (NONE, NONE, NONE, 6),
    }


def test_phones_versioned(spark, run):
    before = _masters(spark).attributes
    after = run.masters.attributes
    assert after.count() == before.count() + 3
    p1 = {r.value: r for r in after.filter("person_id = 1").collect()}
    assert p1["09000000001"].voided == 1 and p1["09000000001"].void_reason == "New value: 09100000001"
    assert p1["other"].voided == 0 and p1["0800000000X"].date_voided == VOIDED_AT
    p6 = after.filter("person_id = 6 AND voided = 0").collect()
    assert sorted(r.value for r in p6) == ["09100000006", "09200000006"]
    retired6 = after.filter("person_id = 6 AND voided = 1").first()
    assert retired6.void_reason == "New value: 09200000006"
    assert after.select("uuid").distinct().count() == after.count()


def test_birthdates_overwritten(run):
    got = {r.person_id: r.birthdate for r in run.masters.persons.collect()}
    assert got == {1: dt.date(1961, 1, 1), 2: dt.date(1960, 1, 1), 3: dt.date(1960, 1, 1),
                   5: dt.date(1960, 1, 1), 6: dt.date(1962, 2, 2)}


def test_addresses_versioned_as_written(run):
    new = run.masters.addresses.filter(F.col("person_address_id").isNull()).collect()
    by_person = {}
    for r in new:
        by_person.setdefault(r.person_id, []).append((r.address2, r.city_village, r.state_province, r.country))
    assert by_person[1] == [("New Road 1", "Site City", "Site State", "Site Land")]
    assert sorted(by_person[5]) == [("New Road 5", "Older City", "Site State", "Site Land"),
                                    ("New Road 5", "Past City", "Site State", "Site Land")]
    assert sorted(a for a, *_ in by_person[6]) == ["A6", "B6"]
    old = {r.person_address_id: r for r in run.masters.addresses.collect() if r.person_address_id}
    assert old[10].voided == 1 and old[10].preferred == 0 and old[20].voided == 0


def test_detail_report(run):
    rows = {(r.line_no, r.update_type): r for r in run.detail.collect()}
    assert len(rows) == 3 * 6 + 1
    assert rows[(2, "Phone")].old_value == "09000000001"
    assert rows[(2, "Address")].old_value == "Old Road 1"
    assert rows[(3, "Phone")].old_value is None
    assert rows[(4, "Phone")].patient_id is None and rows[(4, "Phone")].old_value is None
    assert rows[(2, "Birthdate")].old_value == "1960-01-01"
    assert rows[(5, "Birthdate")].status == Status.PENDING


def test_summary(run):
    got = {r.update_category: tuple(r)[1:] for r in run.summary.collect()}
    assert got == {
        "Phone Updates": (7, 3, 1, 2, 1),
        "Address Updates": (7, 4, 1, 1, 1),
        "Birthdate Updates": (7, 3, 1, 2, 0),
    }


def test_empty_batch_summary_has_null_buckets(spark):
    empty = _batch(spark).limit(0)
    result = run_batch(empty, _masters(spark), CFG)
    assert [tuple(r) for r in result.summary.collect()] == [
        (c, 0, None, None, None, None) for c in ("Phone Updates", "Address Updates", "Birthdate Updates")]
    assert result.masters.attributes.count() == _masters(spark).attributes.count()


def test_rerun_changes_almost_nothing(spark, run):
    again = finalize_statuses(classify_batch(_batch(spark), run.masters, CFG))
    got = {r.line_no: (r.phone_status, r.address_status, r.birthdate_status) for r in again.collect()}
    assert got[2] == (SKIP, SKIP, SKIP)
    assert got[7] == (SKIP, SKIP, DONE) and got[8] == (SKIP, SKIP, SKIP)
    assert got[4] == (FID, FID, FID) and got[5][2] == Status.PENDING


def test_last_wins_appends_only_the_last_line(spark, run):
    last = run_batch(_batch(spark), _masters(spark), CFG, duplicates="last_wins")
    assert sorted(map(tuple, last.staging.collect())) == sorted(map(tuple, run.staging.collect()))
    p6 = last.masters.attributes.filter("person_id = 6 AND voided = 0").collect()
    assert [r.value for r in p6] == ["09200000006"]
    new6 = last.masters.addresses.filter("person_id = 6 AND person_address_id IS NULL").collect()
    assert [r.address2 for r in new6] == ["B6"]
    assert last.masters.attributes.count() == _masters(spark).attributes.count() + 2
