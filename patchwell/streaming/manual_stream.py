"""Form entries processed as they reach the server.

``start_requests_per_day`` counts distinct requests per clinic day and site. Late entries count
in their entry day because the count is keyed by entry day, not arrival; copies of a request are
identical rows (same arrival time), so duplicates are dropped within a watermark on arrival time
(a day by default, which also tolerates rows delivered a little out of order) and the dedup
state stays bounded.

``apply_requests_stream`` applies entries in arrival order. Each micro-batch is judged with
per-patient windows in (received_at, request_id) order against the state left by all earlier
batches: the masters as given, overlaid by per-patient layers of the last applied phone, address
and birthdate. Every batch writes its statuses and its own layer (only the patients it changed)
under its batch id, overwriting on replay, and the stream checkpoint records progress, so a
restart neither repeats nor loses a request and no batch rewrites the state of earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchwell.config import REJECT_INVALID_DATE, RunConfig, Status
from patchwell.functions.dates import strict_date
from patchwell.functions.text import is_blank, text_key, trim_spaces
from patchwell.operators.classify import match_flag, active_address_keys, active_phone_keys
from patchwell.operators.joins import fits, left_lookup, restrict_to_keys
from patchwell.operators.resolve import resolve_art_ids
from patchwell.sources.sinks import path_exists
from patchwell.sources.tables import Masters

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("art_id", T.StringType()),
    T.StructField("new_phone", T.StringType()),
    T.StructField("new_address", T.StringType()),
    T.StructField("new_birthdate", T.StringType()),
    T.StructField("entered_by", T.IntegerType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("entered_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

OVERLAY_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("has_phone", T.BooleanType()),
    T.StructField("has_address", T.BooleanType()),
    T.StructField("has_birthdate", T.BooleanType()),
])


# ---------------------------------------------------------------- requests per day

COUNTED_SCHEMA = "request_id long, day date, location_id int, batch long, received_day date"


def requests_per_day(spark: SparkSession, table: str) -> DataFrame:
    """Distinct requests per entry day and site, from the requests stored so far."""
    return spark.read.schema(COUNTED_SCHEMA).parquet(table).groupBy("day", "location_id") \
        .agg(F.count(F.lit(1)).alias("requests"))


def store_new_requests(batch: DataFrame, batch_id: int, table: str) -> None:
    """Store the requests of a micro-batch that no earlier one stored.

    Repeats of a request carry the same time of receipt, so only the days received in this batch
    are searched for them, however late they come. A batch that is run again replaces its own rows.
    """
    spark = batch.sparkSession
    received = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
    new = batch.select("request_id", F.to_date("entered_at").alias("day"), "location_id",
                       received.alias("received_day")).dropDuplicates(["request_id"])
    if path_exists(spark, table):
        days = [r[0] for r in new.select("received_day").distinct().collect()]
        stored = spark.read.schema(COUNTED_SCHEMA).parquet(table).filter(
            (F.col("batch") < batch_id) & F.col("received_day").isin(days))
        new = new.join(stored.select("received_day", "request_id"), ["received_day", "request_id"], "left_anti")
    new.write.mode("overwrite").partitionBy("received_day").parquet(os.path.join(table, f"batch={batch_id}"))


def request_stream(spark: SparkSession, source: str, file_glob: str | None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def start_requests_per_day(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                           file_glob: str | None = None):
    """Store every request once, for ``requests_per_day``; a restart goes on where the last run stopped."""
    stream = request_stream(spark, source, file_glob)
    table = os.path.join(out_dir, "counted_requests")
    writer = (
        stream.writeStream
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "requests_per_day"))
        .foreachBatch(lambda batch, batch_id: store_new_requests(batch, batch_id, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), table


# ---------------------------------------------------------------- applying requests in order

LAYER_SCHEMA = T.StructType(OVERLAY_SCHEMA.fields + [T.StructField("batch", T.LongType())])


COMPACT_EVERY = 50


def _compacted_upto(spark: SparkSession, out_dir: str, batch_id: int) -> int | None:
    """The last batch folded into the newest compacted state before ``batch_id``, if any.

    Compactions are recorded in a small log after their state is written, so a compaction cut
    short by a stop is never read.
    """
    log = os.path.join(out_dir, "overlay_compactions")
    if not path_exists(spark, log):
        return None
    row = spark.read.parquet(log).filter(F.col("upto") < batch_id).agg(F.max("upto").alias("upto")).first()
    return None if row["upto"] is None else int(row["upto"])


def _read_overlay_layers(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """State left by the batches before ``batch_id``: the newest compacted state (stamped with
    the last batch it covers) and the per-batch layers written after it."""
    upto = _compacted_upto(spark, out_dir, batch_id)
    layers = spark.createDataFrame([], LAYER_SCHEMA)
    if upto is not None:
        base = spark.read.schema(OVERLAY_SCHEMA).parquet(os.path.join(out_dir, "overlay_base", f"upto={upto}"))
        layers = base.withColumn("batch", F.lit(upto).cast("long"))
    path = os.path.join(out_dir, "overlay")
    if path_exists(spark, path):
        lower = -1 if upto is None else upto
        layers = layers.unionByName(spark.read.schema(LAYER_SCHEMA).parquet(path).filter(
            (F.col("batch") > lower) & (F.col("batch") < batch_id)))
    return layers


def _compact(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Fold all state through ``batch_id`` into one table, so later batches read few layers."""
    state = current_overlay(_read_overlay_layers(spark, out_dir, batch_id + 1))
    state.write.mode("overwrite").parquet(os.path.join(out_dir, "overlay_base", f"upto={batch_id}"))
    spark.createDataFrame([(batch_id,)], "upto long").write.mode("append").parquet(
        os.path.join(out_dir, "overlay_compactions"))


def current_overlay(layers: DataFrame) -> DataFrame:
    """Per patient and field, the value of the newest layer that changed that field."""
    def newest(value: str, flag: str):
        return F.max_by(value, F.when(F.col(flag), F.col("batch"))).alias(value)

    return layers.groupBy("patient_id").agg(
        newest("phone", "has_phone"), newest("address", "has_address"),
        newest("birthdate", "has_birthdate"),
        F.max("has_phone").alias("has_phone"), F.max("has_address").alias("has_address"),
        F.max("has_birthdate").alias("has_birthdate"),
    )


def judge_in_order(requests: DataFrame, masters: Masters, overlay_layers: DataFrame,
                   cfg: RunConfig = RunConfig()) -> DataFrame:
    """Statuses of requests judged one after another within each patient.

    Before a patient's first success in a field the state is the value left by earlier batches
    (``overlay_layers``) if any, else the masters' active values; after a success the state is
    the previous valid request's value. So a valid request is skipped when it equals the state,
    and otherwise succeeds. Earlier batches' layers are cut down to this batch's patients first.
    """
    small = fits(requests, cfg.broadcast_max_rows)
    resolved = resolve_art_ids(requests, masters.identifiers, cfg, small)
    known = resolved.filter(F.col("patient_id").isNotNull()).withColumns({
        "_phone_key": text_key("new_phone"), "_addr_key": text_key(trim_spaces("new_address"))})
    overlay = current_overlay(
        restrict_to_keys(overlay_layers, known.select("patient_id"), ["patient_id"], small))
    ov = overlay.select("patient_id", text_key("phone").alias("_ov_pk"),
                        text_key(trim_spaces("address")).alias("_ov_ak"),
                        F.col("birthdate").alias("_ov_bd"), "has_phone", "has_address", "has_birthdate")
    known = left_lookup(known, ov, ["patient_id"], small)
    known = match_flag(known, active_phone_keys(masters.attributes, cfg),
                        ["patient_id", "_phone_key"], "_p_in_master", small)
    known = match_flag(known, active_address_keys(masters.addresses),
                        ["patient_id", "_addr_key"], "_a_in_master", small)
    persons = restrict_to_keys(
        masters.persons.select(F.col("person_id").alias("patient_id"),
                               F.col("birthdate").alias("_stored_bd"), F.lit(True).alias("_has_person")),
        known.select("patient_id"), ["patient_id"], small)
    known = left_lookup(known, persons, ["patient_id"], small)

    run_date = F.to_date("entered_at")
    t = trim_spaces("new_phone")
    phone_valid = ~is_blank("new_phone") & (F.octet_length(t) == cfg.phone_length) & t.startswith(cfg.phone_prefix)
    addr_valid = ~is_blank("new_address")
    bd = F.col("new_birthdate")
    bd_valid = bd.isNotNull() & (bd <= run_date) & (F.year(bd) >= cfg.min_birth_year) & F.col("_has_person").isNotNull()
    in_phone0 = F.when(F.col("has_phone"), F.col("_phone_key") == F.col("_ov_pk")).otherwise(F.col("_p_in_master").isNotNull())
    in_addr0 = F.when(F.col("has_address"), F.col("_addr_key") == F.col("_ov_ak")).otherwise(F.col("_a_in_master").isNotNull())
    bd0 = F.when(F.col("has_birthdate"), F.col("_ov_bd")).otherwise(F.col("_stored_bd"))

    earlier = Window.partitionBy("patient_id").orderBy("received_at", "request_id").rowsBetween(
        Window.unboundedPreceding, -1)
    judged = known.withColumns({
        "_p_done_before": F.max(F.when(phone_valid & ~in_phone0, 1)).over(earlier),
        "_p_prev": F.last(F.when(phone_valid, F.col("_phone_key")), ignorenulls=True).over(earlier),
        "_a_done_before": F.max(F.when(addr_valid & ~in_addr0, 1)).over(earlier),
        "_a_prev": F.last(F.when(addr_valid, F.col("_addr_key")), ignorenulls=True).over(earlier),
        "_b_prev": F.last(F.when(bd_valid, bd), ignorenulls=True).over(earlier),
    })

    def outcome(valid, done_before, same_as_prev, in_state0):
        return F.when(valid & F.col(done_before).isNotNull(),
                      F.when(same_as_prev, F.lit(Status.SKIPPED)).otherwise(F.lit(Status.DONE))) \
            .when(valid & in_state0, F.lit(Status.SKIPPED)).when(valid, F.lit(Status.DONE))

    phone_status = (
        F.when(is_blank("new_phone"), F.lit(Status.NONE))
        .when(F.octet_length(t) != cfg.phone_length, F.lit(Status.FAILED_LENGTH))
        .when(~t.startswith(cfg.phone_prefix), F.lit(Status.FAILED_PREFIX))
        .otherwise(outcome(phone_valid, "_p_done_before", F.col("_phone_key") == F.col("_p_prev"), in_phone0))
    )
    address_status = F.when(is_blank("new_address"), F.lit(Status.NONE)).otherwise(
        outcome(addr_valid, "_a_done_before", F.col("_addr_key") == F.col("_a_prev"), in_addr0))
    prior_bd = F.coalesce(F.col("_b_prev"), bd0)
    birthdate_status = (
        F.when(bd.isNull(), F.lit(Status.NONE))
        .when(bd > run_date, F.lit(Status.FAILED_FUTURE))
        .when(F.year(bd) < cfg.min_birth_year, F.lit(Status.FAILED_PAST))
        .when(F.col("_has_person").isNull(), F.lit(Status.PENDING))
        .when(F.when(F.col("_b_prev").isNotNull() | F.col("has_birthdate"), bd == prior_bd)
              .otherwise(bd.eqNullSafe(F.col("_stored_bd"))), F.lit(Status.SKIPPED))
        .otherwise(F.lit(Status.DONE))
    )
    known = judged.select(
        "request_id", "patient_id", "received_at", "new_phone", "new_address", "new_birthdate",
        phone_status.alias("phone_status"), address_status.alias("address_status"),
        birthdate_status.alias("birthdate_status"))
    unknown = resolved.filter(F.col("patient_id").isNull()).select(
        "request_id", "patient_id", "received_at", "new_phone", "new_address", "new_birthdate",
        F.when(is_blank("new_phone"), F.lit(Status.NONE)).otherwise(F.lit(Status.FAILED_ID)).alias("phone_status"),
        F.when(is_blank("new_address"), F.lit(Status.NONE)).otherwise(F.lit(Status.FAILED_ID)).alias("address_status"),
        F.when(F.col("new_birthdate").isNull(), F.lit(Status.NONE)).otherwise(F.lit(Status.FAILED_ID)).alias("birthdate_status"),
    )
    return known.unionByName(unknown)


def overlay_layer(judged: DataFrame) -> DataFrame:
    """This batch's layer: per patient with a success, the value of its last successful request
    in each field and which fields changed."""
    order = F.struct("received_at", "request_id")

    def last_done(status: str, value: str):
        done = F.col(status) == Status.DONE
        return F.max_by(F.when(done, F.col(value)), F.when(done, order)).alias(value)

    return judged.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        last_done("phone_status", "new_phone").alias("phone"),
        last_done("address_status", "new_address").alias("address"),
        last_done("birthdate_status", "new_birthdate").alias("birthdate"),
        F.max(F.col("phone_status") == Status.DONE).alias("has_phone"),
        F.max(F.col("address_status") == Status.DONE).alias("has_address"),
        F.max(F.col("birthdate_status") == Status.DONE).alias("has_birthdate"),
    ).filter(F.col("has_phone") | F.col("has_address") | F.col("has_birthdate")).select(
        *OVERLAY_SCHEMA.fieldNames())


def parse_requests(requests: DataFrame) -> DataFrame:
    """Birthdate text parsed; requests with invalid text carry a reject reason."""
    text = F.col("new_birthdate")
    none_given = text.isNull() | (text == "")
    parsed = strict_date(text)
    return requests.withColumns({
        "new_birthdate": F.when(none_given, F.lit(None).cast("date")).otherwise(parsed),
        "reject_reason": F.when(~none_given & parsed.isNull(), F.lit(REJECT_INVALID_DATE)),
    })


def apply_request_batch(spark: SparkSession, batch: DataFrame, batch_id: int, masters: Masters,
                        out_dir: str, cfg: RunConfig = RunConfig(), compact_every: int = COMPACT_EVERY) -> None:
    """Judge and apply one micro-batch; idempotent for a given batch id."""
    layers = _read_overlay_layers(spark, out_dir, batch_id)
    seen = os.path.join(out_dir, "statuses")
    fresh = batch.dropDuplicates(["request_id"])
    if path_exists(spark, seen):
        # A copy of a request may arrive in a later batch: drop ids applied before. The history
        # is first cut down to this batch's ids, so it is never shuffled as a whole.
        small = fits(fresh, cfg.broadcast_max_rows)
        done_ids = restrict_to_keys(
            spark.read.parquet(seen).filter(F.col("batch") < batch_id).select("request_id"),
            fresh.select("request_id"), ["request_id"], small)
        fresh = fresh.join(F.broadcast(done_ids) if small else done_ids, "request_id", "left_anti")
    parsed = parse_requests(fresh).persist()
    accepted = parsed.filter(F.col("reject_reason").isNull())
    judged = judge_in_order(accepted, masters, layers, cfg).persist()
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "request_id", F.lit(None).cast("long").alias("patient_id"),
        *[F.lit(None).cast("string").alias(c) for c in ("phone_status", "address_status", "birthdate_status")])
    statuses = judged.select("request_id", "patient_id", "phone_status", "address_status",
                             "birthdate_status").unionByName(rejected)
    statuses.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
        os.path.join(seen, f"batch={batch_id}"))
    overlay_layer(judged).write.mode("overwrite").parquet(
        os.path.join(out_dir, "overlay", f"batch={batch_id}"))
    if (batch_id + 1) % compact_every == 0:
        _compact(spark, out_dir, batch_id)
    judged.unpersist()
    parsed.unpersist()


def apply_requests_stream(spark: SparkSession, source: str, masters: Masters, out_dir: str,
                          cfg: RunConfig = RunConfig(), available_now: bool = True,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None,
                          compact_every: int = COMPACT_EVERY):
    """Start applying form entries from Parquet files in the folder ``source``. A micro-batch
    takes at most ``max_files_per_trigger`` new files, which bounds its per-patient windows."""
    stream = request_stream(spark, source, file_glob, max_files_per_trigger)
    writer = (
        stream.writeStream
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "apply_requests"))
        .foreachBatch(lambda df, batch_id: apply_request_batch(spark, df, batch_id, masters, out_dir, cfg,
                                                               compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def request_statuses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statuses of every applied request."""
    return spark.read.parquet(os.path.join(out_dir, "statuses")).select(
        "request_id", "patient_id", "phone_status", "address_status", "birthdate_status")
