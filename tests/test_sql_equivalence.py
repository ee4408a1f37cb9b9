"""Each query with an SQL statement of its result returns exactly the rows of that statement,
on the regular tables and on the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from patchwell import jobs
from patchwell.operators import classify_sql
from patchwell.operators import sql as sql_files
from patchwell.sources import upload_lines_sql
from tests.conftest import assert_same_rows, data_dir, duck_rows

COMPOSED = {
    "load_upload_lines": upload_lines_sql.LOAD_UPLOAD_LINES_SQL,
    "quarantine_upload_rejects": upload_lines_sql.QUARANTINE_UPLOAD_REJECTS_SQL,
    "reject_reasons_per_file": upload_lines_sql.REJECT_REASONS_PER_FILE_SQL,
    "busiest_art_ids": upload_lines_sql.BUSIEST_ART_IDS_SQL,
    "approx_frequent_art_ids": upload_lines_sql.APPROX_FREQUENT_ART_IDS_SQL,
    "uploads_by_user_day": upload_lines_sql.UPLOADS_BY_USER_DAY_SQL,
    "resolve_art_ids": classify_sql.RESOLVE_ART_IDS_SQL,
    "classify_upload_lines": classify_sql.CLASSIFY_UPLOAD_LINES_SQL,
    "failure_analysis": classify_sql.FAILURE_ANALYSIS_SQL,
    "unchanged_share_per_file": classify_sql.UNCHANGED_SHARE_PER_FILE_SQL,
    "failure_rate_by_location": classify_sql.FAILURE_RATE_BY_LOCATION_SQL,
    "summary_per_file": classify_sql.SUMMARY_PER_FILE_SQL,
    "activity_by_day_range": classify_sql.ACTIVITY_BY_DAY_RANGE_SQL,
    "batch_repeated_patients": classify_sql.BATCH_REPEATED_PATIENTS_SQL,
    "conflicting_batch_updates": classify_sql.CONFLICTING_BATCH_UPDATES_SQL,
    "unresolved_art_ids": classify_sql.UNRESOLVED_ART_IDS_SQL,
    "correction_outcomes_by_uploader": classify_sql.CORRECTION_OUTCOMES_BY_UPLOADER_SQL,
}
STATEMENTS = {**{n: sql_files.statement(n) for n in sql_files.names()}, **COMPOSED}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    got = getattr(jobs, name)(spark, tables).collect()
    assert_same_rows(got, duck_rows(tables, STATEMENTS[name]))
