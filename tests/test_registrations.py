"""Outreach registrations: people are recognised by what two registrations have in common, and added once."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from patchwell.operators.registrations import REGISTRATION_IDENTIFIER, recognise, registration_traits
from patchwell.plans.registrations import add_people, write_tables
from patchwell.sources.tables import Masters, read_masters
from tests.test_run import ADDR, ATTR

PERSON = ("person_id long, gender string, birthdate date, birthdate_estimated int, dead int, creator int, "
          "date_created timestamp_ntz, changed_by int, date_changed timestamp_ntz, voided int, uuid string")
IDENTIFIER = ("patient_identifier_id long, patient_id long, identifier string, identifier_type int, preferred int, "
              "location_id int, voided int, date_created timestamp_ntz, uuid string")
REGISTRATION = ("person_id long, art_id string, phone string, addresses array<string>, birthdate date, location_id int, "
                "registered_by int, registered_at timestamp_ntz")
OLD, VISIT = dt.datetime(2020, 1, 1), dt.datetime(2025, 3, 1)
CLINIC = "08011111111"


def _person(rng):
    """Phone, address and birthdate of a made-up person."""
    street = "".join(rng.choice("bdfklmnrst") + rng.choice("aeiou") for _ in range(3)).title()
    return [f"0{rng.randrange(7 * 10**9, 10**10)}", f"{rng.randrange(1, 400)} {street} Road",
            dt.date(1940, 1, 1) + dt.timedelta(rng.randrange(29000))]


def _altered(rng, person):
    """One of the three replaced, another one written with a slip."""
    new, (gone, slipped) = list(person), rng.sample(range(3), 2)
    new[gone] = _person(rng)[gone]
    phone, address, day = new
    new[slipped] = (f"{phone[:4]}-{phone[4:]}", rng.choice([address.replace("Road", "Rd."), address[:-6] + "x Road"]),
                    day.replace(year=day.year + 1, day=min(day.day, 28)) if day.month == 2 else day.replace(year=day.year + 1))[slipped]
    return new


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up records, registrations of some of them, and people registered twice without a record.
    rng = random.Random(11)
    records = [_person(rng) for _ in range(600)]
    masters = Masters(
        persons=spark.createDataFrame([(i, None, r[2], 0, 0, 1, OLD, None, None, int(i == 599), f"p{i}") for i, r in enumerate(records)], PERSON),
        identifiers=spark.createDataFrame([(i, i, f"ABC00-{i:06}", 4, 1, 3, 0, OLD, f"i{i}") for i in range(600)], IDENTIFIER),
        attributes=spark.createDataFrame([(i, i, r[0], 8, 1, OLD, None, None, 0, None, None, None, f"a{i}") for i, r in enumerate(records)], ATTR),
        addresses=spark.createDataFrame([(i, i, 1, None, r[1], None, None, None, None, 1, OLD, None, None, 0, None, None, f"d{i}")
                                         for i, r in enumerate(records)], ADDR))
    said = [(1000 + i, None, *_altered(rng, records[i])) for i in range(100)]
    for i in range(100):
        person = _person(rng)
        if i % 10 == 0:
            person[0] = CLINIC
        said += [(2000 + i, None, *person), (3000 + i, None, *(person if i % 10 == 0 else _altered(rng, person)))]
    said += [(4000, "abc00-000007 ", None, None, None), (4001, None, None, None, None), (4002, None, "", "-", None),
             (4003, None, *records[599]), (4004, "NEW-1", None, None, None), (4005, "new 1", None, "5 Kala Way", None)]
    rows = [(i, number, phone, address and [address, address.upper()], day, 3, 5, VISIT) for i, number, phone, address, day in said]
    return masters, spark.createDataFrame(rows, REGISTRATION)


@pytest.fixture(scope="module")
def found(tables):
    masters, registrations = tables
    return {r["person_id"]: r for r in recognise(registrations, masters).collect()}


def test_people_with_a_record_get_it_and_others_do_not(tables, found):
    assert len(found) == tables[1].count()
    assert sum(found[1000 + i]["record_id"] == i for i in range(100)) >= 95
    assert sum(found[k + i]["record_id"] is not None for k in (2000, 3000) for i in range(100)) <= 1
    assert found[4000]["record_id"] == 7 and found[4003]["record_id"] is None
    assert all((r["record_id"] is None) == (r["probability"] is None) for r in found.values())


def test_second_registrations_share_the_first_id(found):
    assert sum(found[3000 + i]["first_id"] == 2000 + i for i in range(100)) >= 95
    assert [found[i]["first_id"] for i in (4001, 4002, 4004, 4005)] == [4001, 4002, 4004, 4004]
    assert len({found[2000 + i]["first_id"] for i in range(100)}) == 100


def test_new_people_are_added_once_and_a_second_run_adds_nobody(spark, tables, found, tmp_path):
    masters, registrations = tables
    links = spark.createDataFrame(list(found.values()), "person_id long, record_id long, first_id long, probability double")
    write_tables(add_people(registrations, links, masters), str(tmp_path))
    after = read_masters(spark, str(tmp_path), with_facilities=False)
    new = {r["first_id"] for r in found.values() if r["record_id"] is None}
    assert sorted(r[0] for r in after.persons.select("person_id").collect()) == [*range(600), *sorted(new)]
    for table, key in ((after.attributes, "person_attribute_id"), (after.addresses, "person_address_id"),
                       (after.identifiers, "patient_identifier_id")):
        assert table.where(f"{key} IS NULL").count() == 0 and table.select(key).distinct().count() == table.count()
    assert after.addresses.where("person_id = 2001").count() == 1
    assert [r["patient_id"] for r in after.identifiers.where("identifier = 'NEW-1'").collect()] == [4004]
    again = recognise(registrations, after).collect()
    assert all(r["record_id"] is not None for r in again)
    assert {r["person_id"]: r["first_id"] for r in again} == {i: r["first_id"] for i, r in found.items()}
    rerun = add_people(registrations, spark.createDataFrame(again, links.schema), after)
    for table in ("persons", "identifiers", "attributes", "addresses"):
        assert getattr(rerun, table).count() == getattr(after, table).count()
    assert after.identifiers.where(f"identifier_type = {REGISTRATION_IDENTIFIER}").count() == registrations.count()


def test_no_registrations(tables):
    masters, registrations = tables
    assert recognise(registrations.limit(0), masters).count() == 0


def test_values_are_worked_out_once_and_silent_registrations_left_out(spark):
    # Made-up registrations: the second says nothing.
    rows = [(1, None, "08012345678", ["12 Mill Road"], None, 1, 1, VISIT), (2, " ", "-", ["..."], None, 1, 1, VISIT)]
    traits = registration_traits(spark.createDataFrame(rows, REGISTRATION))
    assert [(r["id"], r["phone"], r["address"], r["number"]) for r in traits.collect()] == [(1, ["8012345678"], ["12 mill"], [])]
    plan = traits._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_" in line]
