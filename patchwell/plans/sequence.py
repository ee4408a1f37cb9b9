"""All uploaded files applied one after another, each run seeing the masters the runs before it
left.

A run changes only the rows of the persons it touches, so rewriting whole master tables after
every file would cost (files x table size). Instead each run writes a *change layer*: every row
of each touched person after the run, plus the list of touched persons. The masters after run k
are a view: base rows of persons no run has touched, and each touched person's rows from the last
run that touched it. A run reads that view only through joins restricted to its own patients, so
the base is scanned but never rewritten. Every ``compact_every`` runs the view is written out as
the new base, which bounds how many layers a read has to combine.

Each file is recorded complete only after its staging rows, quarantine, change layer and report
are written; after a stop the sequence resumes at the first file not recorded complete and redoes
a partly written run. The file list is metadata (one row per file) and is read on the driver; all
row work stays distributed.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchwell.config import RunConfig, Status
from patchwell.operators.joins import fits, restrict_to_keys
from patchwell.operators.reports import detail_report
from patchwell.operators.versioning import (
    default_locality,
    overwrite_birthdates,
    version_addresses,
    version_phones,
)
from patchwell.plans.run import STAGING_COLUMNS, stage_batch
from patchwell.sources import sinks
from patchwell.sources.tables import Masters
from patchwell.sources.upload_lines import accepted_rows, parse_lines, rejected_rows

PROGRESS_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("run_dir", T.StringType()),
    T.StructField("base_dir", T.StringType()),
    T.StructField("run_ts", T.StringType()),
])

LAYERED = {"person_attribute": "attributes", "person": "persons", "person_address": "addresses"}


def _completed(spark: SparkSession, root: str) -> list:
    path = os.path.join(root, "completed")
    if not sinks.path_exists(spark, path):
        return []
    return sorted(spark.read.schema(PROGRESS_SCHEMA).parquet(path).collect(), key=lambda r: r["seq"])


def _record(spark: SparkSession, root: str, seq: int, file_id: int, run_dir: str, base_dir: str | None,
            run_ts: str) -> None:
    spark.createDataFrame([(seq, file_id, run_dir, base_dir, run_ts)], PROGRESS_SCHEMA).write.mode("append").parquet(
        os.path.join(root, "completed"))


def layered_masters(spark: SparkSession, base: Masters, run_dirs: list[str],
                    cfg: RunConfig = RunConfig()) -> Masters:
    """The masters after the given runs, as base rows overlaid by the runs' change layers.

    The index of touched persons (one row per person since the last compaction) is broadcast
    when its size is proven small, so the base is filtered where it is stored, without a shuffle.
    """
    if not run_dirs:
        return base
    touched = spark.read.parquet(*[os.path.join(d, "touched") for d in run_dirs])
    latest = touched.groupBy("person_id").agg(F.max("_seq").alias("_seq"))
    if fits(latest, cfg.broadcast_max_rows):
        latest = F.broadcast(latest)
    views = {}
    for table, attr in LAYERED.items():
        base_rows = getattr(base, attr)
        untouched = base_rows.join(latest.select("person_id"), "person_id", "left_anti")
        layers = spark.read.parquet(*[os.path.join(d, f"{table}_changes") for d in run_dirs])
        current = layers.join(latest, ["person_id", "_seq"], "left_semi")
        views[attr] = untouched.select(*base_rows.columns).unionByName(current.select(*base_rows.columns))
    return base.with_tables(**views)


def _base_from(spark: SparkSession, given: Masters, base_dir: str | None) -> Masters:
    if base_dir is None:
        return given
    return given.with_tables(**{attr: spark.read.parquet(os.path.join(base_dir, table))
                                for table, attr in LAYERED.items()})


def run_file_layered(spark: SparkSession, upload_lines: DataFrame, file_id: int, base: Masters,
                     layers: list[str], seq: int, run_dir: str, cfg: RunConfig) -> DataFrame:
    """One file's run against the layered masters; writes its change layer. Returns staging."""
    current = layered_masters(spark, base, layers, cfg)
    parsed = parse_lines(upload_lines.filter(F.col("file_id") == F.lit(file_id)), cfg)
    # Each run folder is new (or a partly written one being redone), and the run writes its
    # staging, quarantine and report tables in full, so none has to be created empty first.
    with ThreadPoolExecutor(max_workers=1) as pool:
        quarantined = pool.submit(
            sinks.replace_table,
            sinks.add_missing_columns(rejected_rows(parsed), sinks.QUARANTINE_SCHEMA),
            os.path.join(run_dir, "quarantine"))
        staged = stage_batch(accepted_rows(parsed), current, cfg)
        staging = sinks.replace_table(staged.select(*[c for c in STAGING_COLUMNS if c in staged.columns]),
                                      os.path.join(run_dir, "staging"))
        small = fits(staging, cfg.broadcast_max_rows)
        any_done = F.lit(False)
        for c in ("phone_status", "address_status", "birthdate_status"):
            any_done = any_done | (F.col(c) == Status.DONE)
        touched = sinks.replace_table(
            staging.filter(any_done).select(F.col("patient_id").alias("person_id")).distinct()
            .withColumn("_seq", F.lit(seq)),
            os.path.join(run_dir, "touched"))
        mine = {attr: restrict_to_keys(getattr(current, attr), touched, ["person_id"], small)
                for attr in LAYERED.values()}
        changes = {
            "person_attribute": version_phones(mine["attributes"], staging, cfg, small=small),
            "person": overwrite_birthdates(mine["persons"], staging, cfg, small),
            "person_address": version_addresses(mine["addresses"], staging,
                                                default_locality(current.facilities, cfg), cfg, small=small),
        }

        def write(table: str) -> None:
            changes[table].withColumn("_seq", F.lit(seq)).write.mode("overwrite").parquet(
                os.path.join(run_dir, f"{table}_changes"))

        list(ThreadPoolExecutor(max_workers=3).map(write, list(changes)))
        after = layered_masters(spark, base, [*layers, run_dir], cfg)
        sinks.replace_table(detail_report(staging, after.attributes, after.addresses, cfg, small=small),
                            os.path.join(run_dir, "report"))
        quarantined.result()
    return staging


def apply_uploads_in_order(spark: SparkSession, upload_lines: DataFrame, files: DataFrame,
                           masters: Masters, root: str, cfg: RunConfig = RunConfig(),
                           compact_every: int = 25) -> DataFrame:
    """Run every file in (uploaded_at, file_id) order with T = its upload time.

    ``root`` holds one folder per run, the compacted bases and the completion log; calling again
    with the same root runs the files not yet completed; one that was uploaded before completed
    ones but appeared after them runs next. Returns the staging rows of all runs; ``final_masters`` gives the
    masters after the last run.
    """
    order = [(r["file_id"], r["uploaded_at"]) for r in
             files.select("file_id", "uploaded_at").orderBy("uploaded_at", "file_id").collect()]
    completed = _completed(spark, root)
    done = {r["file_id"] for r in completed}
    base_dir = completed[-1]["base_dir"] if completed else None
    layers = [r["run_dir"] for r in completed if r["base_dir"] == base_dir]
    first = completed[-1]["seq"] + 1 if completed else 0
    for seq, (file_id, uploaded_at) in enumerate((f for f in order if f[0] not in done), first):
        base = _base_from(spark, masters, base_dir)
        if layers and len(layers) >= compact_every:
            base_dir = os.path.join(root, f"base-{seq:06d}")
            compacted = layered_masters(spark, base, layers)
            for table, attr in LAYERED.items():
                getattr(compacted, attr).write.mode("overwrite").parquet(os.path.join(base_dir, table))
            base, layers = _base_from(spark, masters, base_dir), []
        run_dir = os.path.join(root, f"run-{seq:06d}-file-{file_id}")
        at = cfg.at(uploaded_at)
        run_file_layered(spark, upload_lines, file_id, base, layers, seq, run_dir, at)
        _record(spark, root, seq, file_id, run_dir, base_dir, at.run_ts)
        layers.append(run_dir)
    runs = [r["run_dir"] for r in _completed(spark, root)]
    if not runs:
        return spark.createDataFrame([], sinks.STAGING_SCHEMA)
    return spark.read.parquet(*[os.path.join(path, "staging") for path in runs])


def saved_reports(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Detail-report rows of the completed runs stored under ``root``, each run's once.

    Only reports of runs made within the inclusive bounds (``yyyy-MM-dd``, meaning midnight, or with
    a time) are opened; a missing bound is open.
    """
    low, high = (b if b is None or len(b) > 10 else f"{b} 00:00:00" for b in (start, end))
    reports = [os.path.join(r["run_dir"], "report") for r in _completed(spark, root)
               if (low is None or r["run_ts"] >= low) and (high is None or r["run_ts"] <= high)]
    return spark.read.schema(sinks.REPORT_SCHEMA).parquet(*reports) if reports \
        else spark.createDataFrame([], sinks.REPORT_SCHEMA)


def final_masters(spark: SparkSession, masters: Masters, root: str) -> Masters:
    """The masters after the last completed run of the sequence stored under ``root``."""
    completed = _completed(spark, root)
    if not completed:
        return masters
    base_dir = completed[-1]["base_dir"]
    layers = [r["run_dir"] for r in completed if r["base_dir"] == base_dir]
    return layered_masters(spark, _base_from(spark, masters, base_dir), layers)
