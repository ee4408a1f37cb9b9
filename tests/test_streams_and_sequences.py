"""Streams equal their batch counterparts; a sequence of files sees earlier runs and resumes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from patchwell import jobs
from patchwell.config import RunConfig, Status
from patchwell.plans.manual import report_manual_updates
from patchwell.plans.sequence import apply_uploads_in_order, saved_reports
from tests.conftest import data_dir
from tests.test_run import _masters


def test_streamed_lines_equal_loader_and_quarantine(spark):
    tables = data_dir("sf0.01")
    streamed = jobs.stream_upload_lines(spark, tables)
    accepted = jobs.load_upload_lines(spark, tables).withColumn("reject_reason", F.lit(None).cast("string"))
    rejected = jobs.quarantine_upload_rejects(spark, tables).withColumn(
        "new_birthdate", F.lit(None).cast("date"))
    expected = accepted.unionByName(rejected)
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected).count() == 0


def test_requests_per_day_counts_each_request_once(spark):
    tables = data_dir("odd")
    got = {(r.day, r.location_id): r.requests for r in jobs.manual_updates_per_day(spark, tables).collect()}
    requests = spark.read.parquet(f"{tables}/manual_updates.parquet").dropDuplicates(["request_id"])
    expected = {(r.day, r.location_id): r.n for r in requests.groupBy(
        F.to_date("entered_at").alias("day"), "location_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == expected


def test_manual_updates_one_row_per_request(spark):
    tables = data_dir("odd")
    got = jobs.apply_manual_updates(spark, tables)
    distinct = spark.read.parquet(f"{tables}/manual_updates.parquet").select("request_id").distinct().count()
    assert got.count() == got.select("request_id").distinct().count() == distinct
    rejected = got.filter(F.col("reject_reason").isNotNull())
    assert rejected.filter(F.col("phone_status").isNotNull()).count() == 0


def test_form_entries_report_each_field_they_name(spark):
    # Made-up requests: one sent twice, one with an impossible birthdate, one that names nothing.
    requests = spark.createDataFrame([
        (1, "PX1", "09100000001", None, ""), (1, "PX1", "09100000001", None, ""),
        (2, "PX2", " ", "Hill 2", "1990-02-30"), (3, "nobody", None, None, "1990-2-3"), (4, "PX1", None, "", None),
    ], "request_id long, art_id string, new_phone string, new_address string, new_birthdate string").withColumns(
        {"entered_at": F.lit(None).cast("timestamp_ntz"), "received_at": F.lit(None).cast("timestamp_ntz"), "location_id": F.lit(1)})
    report, summary = report_manual_updates(spark, requests, _masters(spark), RunConfig(), tempfile.mkdtemp(prefix="literal-"))
    got = {(r.request_id, r.update_type): (r.new_value, r.status, r.reject_reason) for r in report.collect()}
    assert got == {
        (1, "Phone"): ("09100000001", Status.DONE, None),
        (2, "Address"): ("Hill 2", None, "invalid date"), (2, "Birthdate"): ("1990-02-30", None, "invalid date"),
        (3, "Birthdate"): ("1990-02-03", Status.FAILED_ID, None)}
    assert report.count() == len(got) and summary.count() == 3


def test_sequence_sees_earlier_runs_and_resumes(spark):
    # Two made-up files: the second repeats a change of the first.
    lines = spark.createDataFrame([
        (1, 1, "art_id,new_phone,new_address,new_birthdate"),
        (1, 2, "PX1,09100000001,New Road 1,1961-01-01"),
        (2, 1, "art_id,new_phone,new_address,new_birthdate"),
        (2, 2, "PX1,09100000001,New Road 1,1961-01-01"),
        (2, 3, "PX2,09100000002,,"),
    ], "file_id long, line_no int, line string")
    files = spark.createDataFrame([
        (2, dt.datetime(2025, 3, 2, 9, 0)), (1, dt.datetime(2025, 3, 1, 9, 0)),
    ], "file_id long, uploaded_at timestamp_ntz")
    root = tempfile.mkdtemp(prefix="sequence-")
    staging = apply_uploads_in_order(spark, lines, files, _masters(spark), root, RunConfig())
    got = {(r.file_id, r.line_no): (r.phone_status, r.address_status, r.birthdate_status)
           for r in staging.collect()}
    assert got[(1, 2)] == (Status.DONE, Status.DONE, Status.DONE)
    assert got[(2, 2)] == (Status.SKIPPED, Status.SKIPPED, Status.SKIPPED)
    assert got[(2, 3)][0] == Status.DONE
    stamps = {r.file_id: r.date_created for r in staging.collect()}
    assert stamps == {1: dt.datetime(2025, 3, 1, 9, 0), 2: dt.datetime(2025, 3, 2, 9, 0)}
    # Calling again with the same root resumes: every file is recorded, nothing is redone.
    runs = sorted(os.listdir(root))
    again = apply_uploads_in_order(spark, lines, files, _masters(spark), root, RunConfig())
    assert sorted(os.listdir(root)) == runs and again.count() == staging.count()
    # Each run's report is there once, and a date range opens only the reports it needs.
    reported = {bounds: [r.file_id for r in saved_reports(spark, root, *bounds).collect()]
                for bounds in ((None, None), ("2025-03-02", None), (None, "2025-03-02"), ("2025-03-03", None))}
    assert reported == {(None, None): reported[None, None], ("2025-03-02", None): [2] * 4,
                        (None, "2025-03-02"): [1] * 3, ("2025-03-03", None): []}
    assert sorted(reported[None, None]) == [1] * 3 + [2] * 4
    assert len(saved_reports(spark, root, "2025-03-02").inputFiles()) < len(saved_reports(spark, root).inputFiles())


def test_layered_sequence_equals_chained_full_runs(spark):
    # Three made-up files touching overlapping patients; compaction after every file.
    from patchwell.plans.run import apply_upload_file
    from patchwell.plans.sequence import final_masters

    header = "art_id,new_phone,new_address,new_birthdate"
    lines = spark.createDataFrame([
        (1, 1, header), (1, 2, "PX1,09100000001,New Road 1,1961-01-01"), (1, 3, "PX5,,New Road 5,"),
        (2, 1, header), (2, 2, "PX1,09100000011,New Road 1,"), (2, 3, "PX6,09100000006,A6,1970-01-01"),
        (3, 1, header), (3, 2, "PX6,09100000006,B6,"), (3, 3, "PX2,,,1999-09-09"),
    ], "file_id long, line_no int, line string")
    files = spark.createDataFrame([(f, dt.datetime(2025, 3, f, 9, 0)) for f in (1, 2, 3)],
                                  "file_id long, uploaded_at timestamp_ntz")
    masters = _masters(spark)
    root = tempfile.mkdtemp(prefix="sequence-")
    layered = apply_uploads_in_order(spark, lines, files, masters, root, RunConfig(), compact_every=1)
    current, chained = masters, []
    for f in (1, 2, 3):
        result = apply_upload_file(spark, lines, f, current, RunConfig().at(dt.datetime(2025, 3, f, 9, 0)),
                                   out_dir=tempfile.mkdtemp(prefix="chained-"))
        chained += [tuple(r) for r in result.staging.collect()]
        current = result.masters
    assert sorted(map(tuple, layered.select(*result.staging.columns).collect()), key=str) == sorted(chained, key=str)
    final = final_masters(spark, masters, root)
    for attr in ("attributes", "persons", "addresses"):
        a, b = getattr(final, attr), getattr(current, attr)
        assert a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0


def test_form_entry_stream_restarts_without_loss_or_repeat(spark):
    from patchwell.sources.tables import read_masters
    from patchwell.streaming.manual_stream import apply_requests_stream, request_statuses
    from tests.test_brute_force import _sequential_form_entries

    tables = data_dir("odd")
    requests = spark.read.parquet(f"{tables}/manual_updates.parquet")
    ordered = requests.withColumn("_t", F.col("received_at").cast("string"))
    middle = sorted(r._t for r in ordered.select("_t").collect())[requests.count() // 2]
    source, out = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="applied-")
    masters = read_masters(spark, tables, with_facilities=False)
    ordered.filter(F.col("_t") < middle).drop("_t").write.mode("append").parquet(source)
    apply_requests_stream(spark, source, masters, out).awaitTermination()
    first = request_statuses(spark, out).count()
    # The later arrivals land while the job is down; the restart picks up only them.
    ordered.filter(F.col("_t") >= middle).drop("_t").write.mode("append").parquet(source)
    apply_requests_stream(spark, source, masters, out).awaitTermination()
    got = {r.request_id: (r.patient_id, r.phone_status, r.address_status, r.birthdate_status)
           for r in request_statuses(spark, out).collect()}
    assert 0 < first < len(got)
    assert request_statuses(spark, out).count() == len(got)
    assert got == _sequential_form_entries("odd")


def test_line_stream_restarts_without_loss_or_repeat(spark):
    from patchwell.streaming.upload_stream import start_upload_line_streams, streamed_lines

    tables = data_dir("sf0.01")
    lines = spark.read.parquet(f"{tables}/upload_lines.parquet")
    source, out = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="parsed-")
    lines.filter("file_id % 2 = 0").write.mode("append").parquet(source)
    for q in start_upload_line_streams(spark, source, out):
        q.awaitTermination()
    lines.filter("file_id % 2 = 1").write.mode("append").parquet(source)
    for q in start_upload_line_streams(spark, source, out):
        q.awaitTermination()
    got = streamed_lines(spark, out)
    expected = jobs.stream_upload_lines(spark, tables)
    assert got.count() == expected.count() == lines.filter("line_no > 1").count()
    assert got.exceptAll(expected).count() == 0


def test_form_entry_stream_compacts_state_and_stays_exact(spark):
    from patchwell.sources.tables import read_masters
    from patchwell.streaming.manual_stream import apply_requests_stream, request_statuses
    from tests.test_brute_force import _sequential_form_entries

    tables = data_dir("odd")
    requests = spark.read.parquet(f"{tables}/manual_updates.parquet").withColumn(
        "_t", F.col("received_at").cast("string"))
    stamps = sorted(r._t for r in requests.select("_t").collect())
    cuts = [stamps[len(stamps) * k // 5] for k in range(1, 5)]
    bounds = list(zip([None, *cuts], [*cuts, None]))
    source, out = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="applied-")
    for lo, hi in bounds:
        part = requests
        if lo is not None:
            part = part.filter(F.col("_t") >= lo)
        if hi is not None:
            part = part.filter(F.col("_t") < hi)
        part.drop("_t").coalesce(1).write.mode("append").parquet(source)
    masters = read_masters(spark, tables, with_facilities=False)
    apply_requests_stream(spark, source, masters, out, max_files_per_trigger=1,
                          compact_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(out, "overlay_base", "upto=1"))
    got = {r.request_id: (r.patient_id, r.phone_status, r.address_status, r.birthdate_status)
           for r in request_statuses(spark, out).collect()}
    assert got == _sequential_form_entries("odd")
