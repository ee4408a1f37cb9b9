"""Analytics over uploaded correction files and form entries: volumes, rejects, repeats and
conflicts. Line-level work is aggregated per file or per key with partial aggregation, so a
huge file or a hot treatment number never lands whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.functions.text import not_blank, text_key, trim_spaces
from patchwell.operators.joins import fits, lookup_join, restrict_to_keys


def _lines_per_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_all_lines"),
        F.count_if(F.col("line_no") > 1).alias("_data_lines"),
    )


def upload_volume_by_day(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files, data lines and the largest file (all lines) per upload day, re-uploads included."""
    per_file = files.select("file_id", F.to_date("uploaded_at").alias("day")).join(
        _lines_per_file(lines), "file_id", "left")
    return per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("_data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce(F.max("_all_lines"), F.lit(0)).cast("long").alias("largest_file"),
    )


def uploads_by_user_day(files: DataFrame, lines: DataFrame, accepted: DataFrame,
                        rejected: DataFrame) -> DataFrame:
    """Files, data lines, accepted and rejected lines per uploading user and day."""
    per_file = (
        _lines_per_file(lines)
        .join(accepted.groupBy("file_id").agg(F.count(F.lit(1)).alias("_accepted")), "file_id", "full")
        .join(rejected.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rejected")), "file_id", "full")
    )
    joined = files.select("file_id", "uploaded_by", F.to_date("uploaded_at").alias("day")).join(
        per_file, "file_id", "left")

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return joined.groupBy("uploaded_by", "day").agg(
        F.count(F.lit(1)).alias("files"),
        total("_data_lines").alias("data_lines"),
        total("_accepted").alias("accepted"),
        total("_rejected").alias("rejected"),
    )


def reject_reasons_per_file(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("file_id", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))


def art_key_counts(accepted: DataFrame) -> DataFrame:
    """Accepted lines per treatment number as batches compare it."""
    return accepted.groupBy(text_key("art_id").alias("art_key")).agg(F.count(F.lit(1)).alias("lines"))


def busiest_art_ids(accepted: DataFrame, top: int = 20) -> DataFrame:
    """The treatment numbers named by the most accepted lines, with their share of all lines
    (a top-k report: ties by key)."""
    total = accepted.count()
    leaders = art_key_counts(accepted).orderBy(F.col("lines").desc(), "art_key").limit(top)
    # The window runs over the ``top`` rows kept, not over the lines.
    return leaders.select(
        F.row_number().over(Window.orderBy(F.col("lines").desc(), "art_key")).alias("rank"),
        "art_key", "lines",
        (F.col("lines") / F.lit(total if total else None)).alias("share"),
    )


def frequent_art_ids(accepted: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Treatment numbers named by at least ``min_share`` of accepted lines.

    The per-key counts are exact: a distributed aggregate with partial aggregation costs no more
    than a sketch here and has no error, so it meets any error bound asked of an estimate.
    """
    total = accepted.count()
    return art_key_counts(accepted).filter(F.col("lines") >= F.lit(min_share * total))


def batch_repeated_patients(resolved: DataFrame) -> DataFrame:
    """Patients named by two or more lines of the same file."""
    return (
        resolved.filter(F.col("patient_id").isNotNull())
        .groupBy("file_id", "patient_id")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .filter(F.col("lines") >= 2)
    )


def conflicting_batch_updates(resolved: DataFrame) -> DataFrame:
    """Patients given different new values for the same field within one file."""
    values = F.array(
        F.struct(F.lit("Phone").alias("update_type"),
                 F.when(not_blank("new_phone"), text_key("new_phone")).alias("v")),
        F.struct(F.lit("Address").alias("update_type"),
                 F.when(not_blank("new_address"), F.lower(trim_spaces("new_address"))).alias("v")),
        F.struct(F.lit("Birthdate").alias("update_type"), F.col("new_birthdate").cast("string").alias("v")),
    )
    return (
        resolved.filter(F.col("patient_id").isNotNull())
        .select("file_id", "patient_id", F.inline(values))
        .filter(F.col("v").isNotNull())
        .groupBy("file_id", "patient_id", "update_type")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("v").alias("distinct_values"))
        .filter(F.col("distinct_values") >= 2)
    )


def repeated_upload_files(files: DataFrame, lines: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Files whose full content (lines in order, byte for byte) repeats an earlier upload.

    A file is fingerprinted by summing two independent 64-bit hashes of ``(line_no, line)`` over
    its lines: an order-sensitive digest built by partial aggregation, so no file is ever
    gathered in one place. Files are grouped by fingerprint and line count, each is paired with
    the earliest file of its group only (never all pairs), and every pair is then confirmed line
    by line, so a hash collision cannot produce a false match.
    """
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64(F.md5(F.concat_ws("\u0001", F.col("line_no").cast("string"), "line")))
    prints = lines.groupBy("file_id").agg(
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
        F.count(F.lit(1)).alias("lines"),
    )
    ordered = files.select("file_id", "uploaded_at").join(prints, "file_id", "left").select(
        "file_id", "uploaded_at",
        F.coalesce("_h1", F.lit(0).cast("decimal(38,0)")).alias("_h1"),
        F.coalesce("_h2", F.lit(0).cast("decimal(38,0)")).alias("_h2"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
    )
    first = ordered.groupBy("_h1", "_h2", "lines").agg(
        F.min(F.struct("uploaded_at", "file_id")).alias("_first"))
    candidates = ordered.join(first, ["_h1", "_h2", "lines"]).select(
        "file_id", F.col("_first.file_id").alias("original_file_id"), "lines",
    ).filter(F.col("file_id") != F.col("original_file_id"))
    small = fits(candidates, cfg.broadcast_max_rows)
    # Confirm each candidate pair line by line: count the lines that differ.
    mine = lookup_join(lines, candidates.select("file_id", "original_file_id"), "file_id", "inner", small)
    theirs = restrict_to_keys(
        lines.select(F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("_orig_line")),
        candidates, ["original_file_id"], small)
    diffs = (
        mine.join(theirs, ["original_file_id", "line_no"], "left")
        .filter(~F.col("line").eqNullSafe(F.col("_orig_line")))
        .select("file_id").distinct()
    )
    return candidates.join(diffs, "file_id", "left_anti").select("file_id", "original_file_id", "lines")


def manual_sync_delay(requests: DataFrame) -> DataFrame:
    """How late form entries reach the server, per entry day (each request counted once)."""
    distinct = requests.dropDuplicates(["request_id"])
    micros = F.expr("timestampdiff(MICROSECOND, entered_at, received_at)")
    delay = F.floor(micros / F.lit(1_000_000)).cast("long")
    return distinct.select(F.to_date("entered_at").alias("day"), delay.alias("delay")).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("delay") > 86400).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
    )
