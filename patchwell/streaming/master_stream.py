"""Form entries applied to the master tables as they arrive.

Every micro-batch is applied in one pass with the outcome of applying its requests one by one in order of
receipt (see ``plans.backlog``), and its new masters are published when they are complete. A batch that is run
again after a stop, or a request that arrives twice, changes nothing. Each micro-batch writes the masters anew,
so batches should be few and large; ``manual_stream`` judges requests without writing masters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.operators.joins import fits, restrict_to_keys
from patchwell.plans import backlog
from patchwell.session import checkpoint_dir, new_folder
from patchwell.sources import sinks
from patchwell.sources.form_entries import distinct_requests, parse_form_entries
from patchwell.sources.tables import Masters
from patchwell.streaming.manual_stream import request_stream

STATUSES = "request_id long, patient_id long, phone_status string, address_status string, birthdate_status string"


def applied_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per request applied under ``root``; requests with an invalid birthdate have no statuses."""
    return backlog.run_table(spark, root, "requests", STATUSES)


def apply_requests(batch: DataFrame, masters: Masters, root: str, cfg: RunConfig = RunConfig()) -> None:
    """Apply the requests of ``batch`` that are not yet applied under ``root``, and publish the masters after them."""
    spark = batch.sparkSession
    checkpoint_dir(spark)
    known = restrict_to_keys(applied_requests(spark, root).select("request_id"), batch, ["request_id"], fits(batch, cfg.broadcast_max_rows))
    fresh = parse_form_entries(distinct_requests(batch).join(known, "request_id", "left_anti")).checkpoint()
    if fresh.isEmpty():
        return
    run = new_folder(root)
    before = backlog.current_masters(spark, masters, root)
    lines = fresh.where("reject_reason is null").select(
        F.col("request_id").alias("file_id"), F.lit(1).alias("line_no"), "art_id", "new_phone", "new_address", "new_birthdate",
        F.col("received_at").alias("at"), "entered_at")
    staging = backlog.stage_in_order(lines, F.to_date("entered_at"), before, cfg).checkpoint()
    backlog.write_masters(backlog.masters_after(staging, before, cfg, locality="carry_forward"), run)
    statuses = staging.select(F.col("file_id").alias("request_id"), "patient_id", "phone_status", "address_status", "birthdate_status")
    statuses.unionByName(fresh.where("reject_reason is not null").select("request_id"), allowMissingColumns=True) \
        .write.parquet(os.path.join(run, "requests"))
    sinks.publish(spark, root, run)


def start_applying(spark: SparkSession, source: str, masters: Masters, root: str, cfg: RunConfig = RunConfig(),
                   file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Apply all form entries that have arrived in the folder ``source`` since the last call, then stop."""
    return request_stream(spark, source, file_glob, max_files_per_trigger).writeStream \
        .option("checkpointLocation", os.path.join(root, "_checkpoints")) \
        .foreachBatch(lambda batch, _: apply_requests(batch, masters, root, cfg)).trigger(availableNow=True).start()
