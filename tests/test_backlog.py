"""Many files applied in one pass, against one run after another (all people, lines and values are made up)."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from patchwell.plans.run import apply_upload_file
from patchwell.sources import sinks
from patchwell.sources.upload_lines import accepted_rows, parse_lines

HEADER = "art_id,new_phone,new_address,new_birthdate"
LINES, FILES = "file_id long, line_no int, line string", "file_id long, uploaded_at timestamp_ntz"


def made_up_files(seed, count=7):
    """Lines that name few patients and values, so that files repeat, undo and contradict each other."""
    rng, lines = random.Random(seed), []
    for f in range(1, count + 1):
        lines.append((f, 1, HEADER))
        for n in range(2, 2 + rng.randrange(1, 7)):
            patient = rng.choice(["PX1", "px1 ", "PX2", "PX4", "PX5", "PX6", "none"])
            lines.append((f, n, ",".join([
                patient, rng.choice(["", "09000000001", "0900000000a", "0900000000A ", "0900000000b", "123"]),
                rng.choice(["", "Old Road 1", "a road", " A Road ", "b road"]),
                rng.choice(["", "1960-01-01", "1971-01-01", "1972-01-01", "2999-01-01"])])))
    # two files share their upload time, and ids do not follow it
    files = [(f, dt.datetime(2025, 3, 20 - f // 2, 9, 0)) for f in range(1, count + 1)]
    return lines, files


def test_a_failed_run_keeps_the_last_result(spark, monkeypatch):
    from patchwell import jobs
    from tests.conftest import data_dir

    tables = data_dir("sf0.001")
    place = jobs._place(spark, tables, "apply_upload_file")
    before = len(sinks.published(spark, place))
    first, second = (jobs.apply_upload_file(spark, tables).inputFiles()[0] for _ in range(2))
    runs = sinks.published(spark, place)
    assert len(runs) == before + 2 and runs[-1] in second and runs[-1] not in first
    monkeypatch.setattr(sinks, "write_snapshot", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.apply_upload_file(spark, tables)
    assert sinks.published(spark, place) == runs
