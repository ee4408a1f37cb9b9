"""Form entries applied as one batch of literal rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.functions.text import not_blank
from patchwell.plans.run import RunResult, run_batch
from patchwell.sources import sinks
from patchwell.sources.form_entries import distinct_requests, parse_form_entries
from patchwell.sources.tables import Masters


def _run_requests(spark: SparkSession, requests: DataFrame, masters: Masters, cfg: RunConfig,
                  out_dir: str | None) -> tuple[DataFrame, RunResult]:
    """The quarantined requests, and the run of all others judged exactly like a file's lines."""
    parsed = parse_form_entries(distinct_requests(requests))
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "request_id", "art_id", "new_phone", "new_address", F.col("birthdate_text").alias("new_birthdate"), "reject_reason")
    if out_dir is not None:
        rejected = sinks.replace_table(rejected, os.path.join(out_dir, "quarantine_requests"))
    batch = parsed.filter(F.col("reject_reason").isNull()).select(
        "file_id", "line_no", "art_id", "new_phone", "new_address", "new_birthdate")
    return rejected, run_batch(batch, masters, cfg, out_dir)


def apply_manual_updates(spark: SparkSession, requests: DataFrame, masters: Masters,
                         cfg: RunConfig = RunConfig(), out_dir: str | None = None) -> tuple[DataFrame, RunResult]:
    """Apply every distinct request as one run.

    Requests with an invalid birthdate are quarantined and get no statuses. Returns one row per
    distinct request (``request_id, patient_id``, statuses, ``reject_reason``) and the run.
    """
    rejected, result = _run_requests(spark, requests, masters, cfg, out_dir)
    statuses = result.staging.select(
        F.col("line_no").alias("request_id"), "patient_id", "phone_status", "address_status",
        "birthdate_status", F.lit(None).cast("string").alias("reject_reason"))
    return statuses.unionByName(rejected.select("request_id", "reject_reason"), allowMissingColumns=True), result


def report_manual_updates(spark: SparkSession, requests: DataFrame, masters: Masters,
                          cfg: RunConfig = RunConfig(), out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply every distinct request as one run and report it field by field.

    Returns one row per request and supplied field (``request_id, update_type, art_id, patient_id,
    old_value, new_value, status, reject_reason``) and the run's summary. Fields of a quarantined
    request carry the text as given and the reason, but no outcome.
    """
    rejected, result = _run_requests(spark, requests, masters, cfg, out_dir)
    applied = result.detail.select(
        F.col("line_no").alias("request_id"), "update_type", "art_id", "patient_id", "old_value", "new_value",
        "status", F.lit(None).cast("string").alias("reject_reason"))
    given = {"Phone": not_blank("new_phone"), "Address": not_blank("new_address"), "Birthdate": F.col("new_birthdate") != ""}
    fields = F.array(*[F.struct(F.lit(kind).alias("update_type"), F.col(f"new_{kind.lower()}").alias("new_value"),
                                supplied.alias("_supplied")) for kind, supplied in given.items()])
    refused = rejected.select("request_id", "art_id", "reject_reason", F.inline(fields)).filter("_supplied").drop("_supplied")
    return applied.unionByName(refused, allowMissingColumns=True), result.summary
