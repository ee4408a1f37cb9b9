"""One correction run over one batch: the whole audited merge.

    batch -> resolve -> validate each field -> skip unchanged values
          -> phones, addresses: retire the old rows, append new ones (type-2 history)
          -> birthdates: overwrite (type 1), remembering the old value in staging
          -> detail report, summary by field, activity by day

The classified staging rows are the single source every output depends on, so they are stored
(or checkpointed when no output folder is given) before anything reads the masters' new versions.
Masters are never modified; with an output folder the run writes new snapshots and reads them
back, which also cuts the lineage of everything built on them.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.operators.classify import classify_batch, finalize_statuses
from patchwell.operators.joins import fits
from patchwell.operators.reports import activity_by_day, detail_report, summary_by_field
from patchwell.operators.versioning import (
    default_locality,
    overwrite_birthdates,
    run_ts,
    version_addresses,
    version_phones,
)
from patchwell.session import checkpoint_dir
from patchwell.sources import sinks
from patchwell.sources.tables import Masters
from patchwell.sources.upload_lines import accepted_rows, parse_lines, rejected_rows

STAGING_COLUMNS = (
    "file_id", "line_no", "art_id", "new_phone", "new_address", "new_birthdate", "old_birthdate",
    "patient_id", "phone_status", "address_status", "birthdate_status", "date_created",
)


@dataclass
class RunResult:
    staging: DataFrame
    masters: Masters
    detail: DataFrame
    summary: DataFrame
    daily: DataFrame
    rejects: DataFrame | None = None
    out_dir: str | None = None


def stage_batch(batch: DataFrame, masters: Masters, cfg: RunConfig = RunConfig(),
                run_date: Column | None = None, small: bool | None = None) -> DataFrame:
    """Classified, finalized staging rows (every 'ready' becomes 'updated successfully')."""
    classified = classify_batch(batch, masters, cfg, run_date, small)
    return finalize_statuses(classified).withColumn("date_created", run_ts(cfg))


def _store(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    if out_dir is None:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint()
    return sinks.write_snapshot(df, os.path.join(out_dir, name))


def _store_together(frames: dict[str, DataFrame], out_dir: str | None) -> dict[str, DataFrame]:
    """Store independent outputs with concurrent Spark jobs.

    Each output is a separate job that often leaves most of the cluster idle on its own (a small
    batch rewrites a master table in one pass), so the jobs are submitted from driver threads and
    share the executors.
    """
    if out_dir is None or len(frames) == 1:
        return {name: _store(df, out_dir, name) for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(_store, df, out_dir, name) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def run_batch(batch: DataFrame, masters: Masters, cfg: RunConfig = RunConfig(),
              out_dir: str | None = None, duplicates: str = "apply_all",
              locality: str = "as_written") -> RunResult:
    """Apply one batch to the masters and report it.

    ``duplicates="apply_all"`` appends a row for every successful line of a repeated patient;
    ``"last_wins"`` appends only each patient's last one. ``locality`` is passed to
    ``version_addresses``.
    """
    staged = stage_batch(batch, masters, cfg)
    staging = staged.select(*[c for c in STAGING_COLUMNS if c in staged.columns])
    staging = _store(staging, out_dir, "staging")
    # One count of the stored staging rows bounds every per-person change set of the run.
    small = fits(staging, cfg.broadcast_max_rows)
    last_wins = duplicates == "last_wins"
    defaults = default_locality(masters.facilities, cfg)
    new_attributes = version_phones(masters.attributes, staging, cfg, last_wins, small)
    new_addresses = version_addresses(masters.addresses, staging, defaults, cfg, locality, last_wins, small)
    # The report reads only the batch patients' rows of the new tables, so it is computed from
    # the same plans and written alongside the snapshots instead of after them.
    stored = _store_together({
        "person_attribute": new_attributes,
        "person": overwrite_birthdates(masters.persons, staging, cfg, small),
        "person_address": new_addresses,
        "report": detail_report(staging, new_attributes, new_addresses, cfg, small=small),
    }, out_dir)
    attributes, persons, addresses = stored["person_attribute"], stored["person"], stored["person_address"]
    detail = stored["report"]
    after = masters.with_tables(attributes=attributes, persons=persons, addresses=addresses)
    return RunResult(
        staging=staging,
        masters=after,
        detail=detail,
        summary=summary_by_field(staging),
        daily=activity_by_day(detail),
        out_dir=out_dir,
    )


def apply_upload_file(spark: SparkSession, upload_lines: DataFrame, file_id: int, masters: Masters,
                      cfg: RunConfig = RunConfig(), out_dir: str | None = None,
                      duplicates: str = "apply_all", locality: str = "as_written") -> RunResult:
    """Parse one uploaded file, quarantine its rejects and apply its accepted lines as one run.

    With ``out_dir`` the run first creates its staging, report and quarantine tables if absent,
    then replaces their rows and writes new master snapshots beside them.
    """
    lines = upload_lines.filter(F.col("file_id") == F.lit(file_id))
    parsed = parse_lines(lines, cfg)
    batch = accepted_rows(parsed)
    if out_dir is None:
        result = run_batch(batch, masters, cfg, out_dir, duplicates, locality)
        result.rejects = rejected_rows(parsed)
        return result
    sinks.ensure_run_tables(spark, out_dir)
    # The quarantine write needs nothing from the run, so it proceeds beside it.
    with ThreadPoolExecutor(max_workers=1) as pool:
        quarantined = pool.submit(
            sinks.replace_table,
            sinks.add_missing_columns(rejected_rows(parsed), sinks.QUARANTINE_SCHEMA),
            os.path.join(out_dir, "quarantine"),
        )
        result = run_batch(batch, masters, cfg, out_dir, duplicates, locality)
        result.rejects = quarantined.result()
    return result
