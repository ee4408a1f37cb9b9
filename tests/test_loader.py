"""Loader rules on lines the test builds (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from patchwell.sources.correction_files import load_inline_rows, read_correction_files
from patchwell.sources.upload_lines import accepted_rows, load_upload_lines, parse_lines, quarantine_upload_rejects, rejected_rows

HEADER = "art_id,new_phone,new_address,new_birthdate"
LONG_ADDRESS = "A" * 256

LINES = [
    "PX1,09100000001,,1971-04-02",
    "PX2,09100000002,Mill Lane   ,",
    "PX3,,Hill Top,1972-11-30\r",
    '0044,09100000004,"Dock 4, East",',
    "PX5,09100000005,Dock 4, East,",
    "PX6,09100000006",
    "PX7,,,1984-02-30",
    "PX8,\\N,\\N,1984-2-9",
    "\\N,09100000009,,",
    f"PX10,,{LONG_ADDRESS},",
    'PX11,,"say ""hi"", there", 2001-1-1 ',
    "",
    "PX13,,,1990/04/04",
]


def _lines(spark, rows, file_id=1):
    data = [(file_id, 1, HEADER)] + [(file_id, i + 2, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "file_id long, line_no int, line string")


def test_accepted_rows(spark):
    got = {r.line_no: r for r in load_upload_lines(_lines(spark, LINES)).collect()}
    assert set(got) == {2, 3, 4, 5, 9, 12}
    assert (got[2].new_phone, got[2].new_address, got[2].new_birthdate) == ("09100000001", "", dt.date(1971, 4, 2))
    assert got[3].new_address == "Mill Lane   " and got[3].new_birthdate is None
    assert got[4].new_phone == "" and got[4].new_birthdate == dt.date(1972, 11, 30)
    assert got[5].art_id == "0044" and got[5].new_address == "Dock 4, East"
    assert got[9].new_phone is None and got[9].new_address is None and got[9].new_birthdate == dt.date(1984, 2, 9)
    assert got[12].new_address == 'say "hi", there' and got[12].new_birthdate == dt.date(2001, 1, 1)


def test_rejects_and_law(spark):
    lines = _lines(spark, LINES)
    rejects = {r.line_no: r for r in quarantine_upload_rejects(lines).collect()}
    assert {k: v.reject_reason for k, v in rejects.items()} == {
        6: "field count", 7: "field count", 8: "invalid date", 10: "missing identifier",
        11: "too long", 13: "field count", 14: "invalid date",
    }
    assert rejects[6].art_id is None and rejects[10].art_id == "\\N"
    assert rejects[14].new_birthdate == "1990/04/04"
    parsed = parse_lines(lines).count()
    assert parsed == len(LINES) == load_upload_lines(lines).count() + len(rejects)


def test_header_always_dropped(spark):
    data = [(7, 1, "PX1,09100000001,,"), (7, 2, "PX2,09100000002,,")]
    lines = spark.createDataFrame(data, "file_id long, line_no int, line string")
    assert [r.art_id for r in load_upload_lines(lines).collect()] == ["PX2"]


def test_files_read_from_storage_match_stored_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # A bare carriage return ends a line in a text file, so file lines carry none of their own.
    file_lines = [line.rstrip("\r") for line in LINES]
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write(HEADER + "\r\n" + "\r\n".join(file_lines[:5]) + "\r\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as fh:
        fh.write(HEADER + "\n" + "\n".join(file_lines[5:9]) + "\n")
    lines = read_correction_files(spark, folder)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    assert [n for n, _ in sorted(by_file["a.csv"])] == list(range(1, 7))
    assert sorted(by_file["b.csv"])[1] == (2, LINES[5])
    assert load_upload_lines(lines.drop("file_name")).count() == 4 + 1


def test_inline_rows_leave_omitted_fields_null(spark):
    parsed = load_inline_rows(spark, [
        {"art_id": "PX1", "new_phone": "09100000001", "new_address": "Hill", "new_birthdate": "1980-1-2"},
        {"art_id": "PX2", "new_phone": "09100000002"},
        {"art_id": "PX3", "new_birthdate": "1990-05-06"},
        {"art_id": "PX4", "new_birthdate": "1990-02-30"},
    ])
    refused = rejected_rows(parsed).collect()
    assert [(r.art_id, r.new_birthdate, r.reject_reason) for r in refused] == [("PX4", "1990-02-30", "invalid date")]
    rows = accepted_rows(parsed).orderBy("line_no").collect()
    assert len(rows) == 3
    assert rows[1].new_address is None and rows[1].new_birthdate is None
    assert rows[2].new_phone is None and rows[2].new_birthdate == dt.date(1990, 5, 6)
