"""Runs over uploaded correction files: each file alone, or all files one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.operators.classify import classify_batch, finalize_statuses
from patchwell.operators.joins import fits, left_lookup
from patchwell.operators.reports import report_rows
from patchwell.sources.tables import Masters
from patchwell.sources.upload_lines import load_upload_lines


def first_upload(files: DataFrame) -> int | None:
    """The earliest upload in (uploaded_at, file_id) order: the next file a clinic would apply."""
    row = files.orderBy("uploaded_at", "file_id").select("file_id").first()
    return None if row is None else int(row["file_id"])


def with_upload_time(batch: DataFrame, files: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Add each line's ``uploaded_at`` (one row per file, so the batch keeps its row count)."""
    uploads = files.select("file_id", "uploaded_at")
    return left_lookup(batch, uploads, ["file_id"], fits(uploads, cfg.broadcast_max_rows))


def classify_each_file(lines: DataFrame, files: DataFrame, masters: Masters,
                       cfg: RunConfig = RunConfig()) -> DataFrame:
    """Every accepted line judged against the given masters with run date = its file's upload day.

    Classification only reads the masters as they were before a run, so judging all files in
    one distributed pass equals running each file alone. Statuses are finalized ('ready'
    counted as 'updated successfully'); ``uploaded_at`` is kept as the run time.
    """
    batch = with_upload_time(load_upload_lines(lines, cfg), files, cfg)
    classified = classify_batch(batch, masters, cfg, run_date=F.to_date("uploaded_at"))
    return finalize_statuses(classified)


def report_rows_each_file(lines: DataFrame, files: DataFrame, masters: Masters,
                          cfg: RunConfig = RunConfig()) -> DataFrame:
    """Detail-report rows of every file run alone at its upload time, without old values.

    Counting outcomes needs only the statuses, so the masters after each run are not built.
    """
    staged = classify_each_file(lines, files, masters, cfg)
    return report_rows(staged, F.lit(None), F.lit(None), F.col("uploaded_at"))
