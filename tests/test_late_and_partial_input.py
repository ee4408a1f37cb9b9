"""Input that comes late, again or in part, on made-up rows."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from patchwell import jobs
from patchwell.config import RunConfig
from patchwell.operators.linkage import possible_duplicate_persons
from patchwell.plans.sequence import apply_uploads_in_order
from patchwell.streaming.manual_stream import REQUEST_SCHEMA, requests_per_day, start_requests_per_day
from tests.conftest import data_dir
from tests.test_run import ADDR, ATTR, _masters


def request(number: int, entered: dt.datetime, received: dt.datetime) -> tuple:
    return (number, "PX1", None, None, None, 1, 53, entered, received)


def test_requests_delivered_late_and_again_count_once(spark):
    source, out = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="counts-")
    day = dt.datetime(2025, 3, 20, 9)
    old = day - dt.timedelta(days=10)
    deliveries = [[request(1, day, day)], [request(2, old, old), request(1, day, day)],
                  [request(2, old, old), request(3, old, day), request(3, old, day)]]
    for rows in deliveries:
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query, table = start_requests_per_day(spark, source, out)
        query.awaitTermination()
    got = {r["day"]: r["requests"] for r in requests_per_day(spark, table).collect()}
    assert got == {day.date(): 1, old.date(): 2}


def test_requests_of_a_table_in_several_files_are_counted(spark):
    tables, day = tempfile.mkdtemp(prefix="tables-"), dt.datetime(2025, 3, 20, 9)
    rows = spark.createDataFrame([request(n, day, day) for n in range(6)], REQUEST_SCHEMA)
    rows.repartition(3).write.parquet(f"{tables}/manual_updates.parquet")
    assert [tuple(r) for r in jobs.manual_updates_per_day(spark, tables).collect()] == [(day.date(), 53, 6)]


def test_lines_of_a_table_in_several_files_are_streamed(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    texts = ["art_id,new_phone,new_address,new_birthdate", "PX1,09100000001,,", "PX2,,,no date", "PX3,,12 Mill Road,"]
    lines = spark.createDataFrame([(1, n, text) for n, text in enumerate(texts, 1)], "file_id long, line_no int, line string")
    lines.repartition(3).write.parquet(f"{tables}/upload_lines.parquet")
    got = {r["line_no"]: r["reject_reason"] is None for r in jobs.stream_upload_lines(spark, tables).collect()}
    assert got == {2: True, 3: False, 4: True}


def test_late_file_is_applied_and_none_twice(spark):
    header = "art_id,new_phone,new_address,new_birthdate"
    lines = spark.createDataFrame([(f, n, text) for f in (1, 2, 3) for n, text in (
        (1, header), (2, f"PX1,0910000000{f},,"))], "file_id long, line_no int, line string")
    stamp = {f: dt.datetime(2025, 3, f, 9) for f in (1, 2, 3)}
    files = lambda *ids: spark.createDataFrame([(f, stamp[f]) for f in ids], "file_id long, uploaded_at timestamp_ntz")
    root, masters = tempfile.mkdtemp(prefix="sequence-"), _masters(spark)
    none = apply_uploads_in_order(spark, lines, files(1).limit(0), masters, root, RunConfig())
    assert none.count() == 0 and "phone_status" in none.columns
    apply_uploads_in_order(spark, lines, files(1, 3), masters, root, RunConfig())
    staging = apply_uploads_in_order(spark, lines, files(1, 2, 3), masters, root, RunConfig())
    assert sorted(r["file_id"] for r in staging.collect()) == [1, 2, 3]


def test_later_holders_meet_and_all_evidence_counts(spark):
    persons = spark.createDataFrame([(1, dt.date(1970, 1, 1)), (2, dt.date(1980, 1, 1)), (3, dt.date(1980, 1, 1))],
                                    "person_id long, birthdate date")
    old = dt.datetime(2020, 1, 1)
    phones = spark.createDataFrame([(p, p, "09100000000", 8, 1, old, None, None, 0, None, None, None, f"a{p}") for p in (1, 2, 3)], ATTR)
    homes = spark.createDataFrame([(p, p, 1, None, "12 Mill Road", None, None, None, None, 1, old, None, None, 0, None, None, f"x{p}")
                                   for p in (2, 3)], ADDR)
    ids = spark.createDataFrame([], "patient_identifier_id long, patient_id long, identifier string, identifier_type int, voided int")
    pairs = {(r["person_id"], r["candidate_person_id"]): r for r in possible_duplicate_persons(persons, phones, homes, ids).collect()}
    assert set(pairs) == {(1, 2), (1, 3), (2, 3)}
    assert pairs[2, 3]["same_address"] and pairs[2, 3]["same_phone"] and pairs[2, 3]["same_birthdate"]


def test_accepted_phones_hold_something_other_than_digits(spark):
    got = jobs.accepted_phones_not_all_digits(spark, data_dir("sf0.001")).collect()
    assert all(not re.fullmatch("[0-9]*", r["new_phone"].strip(" ")) for r in got)
