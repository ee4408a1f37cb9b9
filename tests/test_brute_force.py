"""Queries without an SQL statement, checked against straightforward Python over the same
tables (small enough to hold in memory here), or against exact values within the stated error."""

from __future__ import annotations

import datetime as dt
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patchwell import jobs
from patchwell.config import Status
from patchwell.operators.ranking import row_number_within
from tests.conftest import data_dir


def _table(folder, name):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()


def _key(s):
    return None if s is None else s.rstrip(" ").lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_person_groups_match_union_find(spark, folder):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = {}
    for r in _table(folder, "person_attribute"):
        if r["person_attribute_type_id"] == 8 and r["voided"] == 0 and r["value"] is not None:
            v = r["value"].strip(" ")
            if v:
                holders.setdefault(("p", v), set()).add(r["person_id"])
    for r in _table(folder, "patient_identifier"):
        if r["identifier_type"] == 4 and r["voided"] == 0:
            holders.setdefault(("i", _key(r["identifier"])), set()).add(r["patient_id"])
    for people in holders.values():
        people = sorted(people)
        for p in people[1:]:
            parent[find(p)] = find(people[0])
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    expected = {p: (min(g), len(g)) for g in members.values() if len(g) >= 2 for p in g}
    got = {r.person_id: (r.group_id, r.size) for r in jobs.linked_person_groups(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_upload_files_match_direct_comparison(spark, folder):
    content = {}
    for r in sorted(_table(folder, "upload_lines"), key=lambda r: (r["file_id"], r["line_no"])):
        content.setdefault(r["file_id"], []).append(r["line"])
    files = sorted(_table(folder, "upload_files"), key=lambda r: (r["uploaded_at"], r["file_id"]))
    expected, first = {}, {}
    for f in files:
        body = tuple(content.get(f["file_id"], []))
        if body in first:
            expected[f["file_id"]] = (first[body], len(body))
        else:
            first[body] = f["file_id"]
    got = {r.file_id: (r.original_file_id, r.lines) for r in jobs.repeated_upload_files(spark, data_dir(folder)).collect()}
    assert got == expected


def test_birth_year_quantiles_within_one_percent_of_rank(spark):
    years = {}
    for r in _table("sf0.1", "person"):
        if r["voided"] == 0 and r["birthdate"] is not None:
            years.setdefault(r["gender"], []).append(r["birthdate"].year)
    got = jobs.approx_birth_year_quantiles(spark, data_dir("sf0.1")).collect()
    assert {(r.gender, r.q) for r in got} == {(g, q) for g in years for q in (0.25, 0.5, 0.75)}
    for r in got:
        ys = sorted(years[r.gender])
        n = len(ys)
        exact_rank = math.ceil(r.q * n)
        ranks = [i + 1 for i, y in enumerate(ys) if y == r.birth_year]
        assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_phones_by_country_within_five_percent(spark):
    countries = {}
    for r in _table("sf0.1", "person_address"):
        if r["voided"] == 0 and r["preferred"] == 1:
            countries.setdefault(r["person_id"], set()).add(r["country"])
    exact = {}
    for r in _table("sf0.1", "person_attribute"):
        if r["person_attribute_type_id"] == 8 and r["voided"] == 0 and r["value"] is not None:
            v = r["value"].strip(" ")
            if v:
                for c in countries.get(r["person_id"], {None}):
                    exact.setdefault(c, set()).add(v)
    got = {r.country: r.distinct_phones for r in jobs.approx_distinct_phones_by_country(spark, data_dir("sf0.1")).collect()}
    assert set(got) == set(exact)
    for c, values in exact.items():
        assert abs(got[c] - len(values)) <= 0.05 * len(values)


def test_skew_balanced_ranking_equals_window(spark):
    rng = random.Random(7)
    rows = [(1 if rng.random() < 0.4 else rng.randint(2, 60), rng.randint(0, 40), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g long, t int, id long")
    balanced = row_number_within(df, ["g"], ["t", "id"], "rn", partitions=5)
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")))
    assert sorted(map(tuple, balanced.collect())) == sorted(map(tuple, plain.collect()))


def _sequential_form_entries(folder):
    """Form entries applied one by one in arrival order, in plain Python."""
    ids = {}
    for r in _table(folder, "patient_identifier"):
        if r["identifier_type"] == 4 and r["voided"] == 0:
            ids.setdefault(_key(r["identifier"]), set()).add(r["patient_id"])
    phones, addrs = {}, {}
    for r in _table(folder, "person_attribute"):
        if r["person_attribute_type_id"] == 8 and r["voided"] == 0:
            phones.setdefault(r["person_id"], set()).add(_key(r["value"]))
    for r in _table(folder, "person_address"):
        if r["voided"] == 0 and r["preferred"] == 1:
            text = r["address2"] if r["address2"] is not None else r["address1"]
            addrs.setdefault(r["person_id"], set()).add(_key(text.strip(" ")) if text is not None else None)
    born = {r["person_id"]: r["birthdate"] for r in _table(folder, "person")}
    requests = {}
    for r in _table(folder, "manual_updates"):
        requests.setdefault(r["request_id"], r)
    out = {}
    for r in sorted(requests.values(), key=lambda r: (r["received_at"], r["request_id"])):
        text = r["new_birthdate"]
        bd = None
        if text not in (None, ""):
            t = text.strip(" ")
            try:
                parts = t.split("-")
                assert len(parts) == 3 and len(parts[0]) == 4 and all(p.isdigit() for p in parts)
                assert all(1 <= len(p) <= 2 for p in parts[1:])
                bd = dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
            except (AssertionError, ValueError):
                out[r["request_id"]] = (None, None, None, None)
                continue
        cands = ids.get(_key(r["art_id"]), set())
        pid = min(cands) if cands else None
        run_date = r["entered_at"].date()
        phone, addr = r["new_phone"], r["new_address"]
        if phone is None or phone.strip(" ") == "":
            ps = Status.NONE
        elif pid is None:
            ps = Status.FAILED_ID
        elif len(phone.strip(" ").encode()) != 11:
            ps = Status.FAILED_LENGTH
        elif not phone.strip(" ").startswith("0"):
            ps = Status.FAILED_PREFIX
        elif _key(phone) in phones.get(pid, set()):
            ps = Status.SKIPPED
        else:
            ps = Status.DONE
            phones[pid] = {_key(phone)}
        if addr is None or addr.strip(" ") == "":
            as_ = Status.NONE
        elif pid is None:
            as_ = Status.FAILED_ID
        elif _key(addr.strip(" ")) in addrs.get(pid, set()):
            as_ = Status.SKIPPED
        else:
            as_ = Status.DONE
            addrs[pid] = {_key(addr.strip(" "))}
        if bd is None:
            bs = Status.NONE
        elif pid is None:
            bs = Status.FAILED_ID
        elif bd > run_date:
            bs = Status.FAILED_FUTURE
        elif bd.year < 1900:
            bs = Status.FAILED_PAST
        elif pid not in born:
            bs = Status.PENDING
        elif bd == born[pid]:
            bs = Status.SKIPPED
        else:
            bs = Status.DONE
            born[pid] = bd
        out[r["request_id"]] = (pid, ps, as_, bs)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_form_entries_match_sequential_replay(spark, folder):
    got = {r.request_id: (r.patient_id, r.phone_status, r.address_status, r.birthdate_status)
           for r in jobs.stream_manual_updates(spark, data_dir(folder)).collect()}
    assert got == _sequential_form_entries(folder)


def test_batch_rows_numbered_in_order(spark):
    from patchwell.operators.ranking import number_batch_rows

    rng = random.Random(11)
    rows = [(rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "received long, request_id long")
    got = number_batch_rows(df, ["received", "request_id"], "n").collect()
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert {(r.received, r.request_id): r.n for r in got} == expected
