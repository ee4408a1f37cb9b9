"""Validate each supplied field and compare it with the record: the read-only half of a run.

Every field has its own status, so a bad phone does not block the address on the same line. The
first rule that applies wins:

* phone: blank -> no update needed; no patient -> invalid ART ID; trimmed length (bytes) not the
  standard -> length failure; trimmed text not starting with the prefix -> prefix failure; equal
  (case- and trailing-space-insensitive, leading spaces count) to one of the patient's active
  phones -> skipped; else ready.
* address: blank; no patient; trimmed text equal to the trimmed current line of one of the
  patient's active preferred addresses -> skipped; else ready.
* birthdate: NULL; no patient; after the run date -> future; year before the minimum -> too old;
  no person row -> pending; equal to the stored date -> skipped; else ready.

Each field reads only its own master table, so all three are classified against the masters as
they were before the run. Lookups are cut down to the batch's keys before joining (see
``operators.joins``); lines without a patient never enter those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig, Status
from patchwell.functions.dates import format_day
from patchwell.functions.text import address_text, is_blank, text_key, trim_spaces
from patchwell.operators.joins import fits, left_lookup, restrict_to_keys
from patchwell.operators.resolve import resolve_art_ids
from patchwell.session import checkpoint_dir
from patchwell.sources.tables import Masters

STATUS_COLUMNS = ("phone_status", "address_status", "birthdate_status")


def active_phone_keys(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """``(patient_id, _phone_key)`` of every active phone attribute."""
    return attributes.filter(
        (F.col("person_attribute_type_id") == cfg.phone_attribute_type) & (F.col("voided") == 0)
    ).select(F.col("person_id").alias("patient_id"), text_key("value").alias("_phone_key"))


def active_address_keys(addresses: DataFrame) -> DataFrame:
    """``(patient_id, _addr_key)`` of every active preferred address's compared line."""
    return addresses.filter((F.col("voided") == 0) & (F.col("preferred") == 1)).select(
        F.col("person_id").alias("patient_id"),
        text_key(trim_spaces(address_text())).alias("_addr_key"),
    )


def match_flag(batch: DataFrame, master_keys: DataFrame, on: list[str], flag: str,
                small: bool) -> DataFrame:
    found = (
        restrict_to_keys(master_keys, batch.select(*on), on, small)
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return left_lookup(batch, found, on, small)


def phone_status(run_cfg: RunConfig = RunConfig()) -> Column:
    phone = F.col("new_phone")
    trimmed = trim_spaces(phone)
    return (
        F.when(is_blank(phone), F.lit(Status.NONE))
        .when(F.col("patient_id").isNull(), F.lit(Status.FAILED_ID))
        .when(F.octet_length(trimmed) != run_cfg.phone_length, F.lit(Status.FAILED_LENGTH))
        .when(~trimmed.startswith(run_cfg.phone_prefix), F.lit(Status.FAILED_PREFIX))
        .when(F.col("_phone_match"), F.lit(Status.SKIPPED))
        .otherwise(F.lit(Status.READY))
    )


def address_status() -> Column:
    return (
        F.when(is_blank("new_address"), F.lit(Status.NONE))
        .when(F.col("patient_id").isNull(), F.lit(Status.FAILED_ID))
        .when(F.col("_addr_match"), F.lit(Status.SKIPPED))
        .otherwise(F.lit(Status.READY))
    )


def birthdate_status(run_date: Column, run_cfg: RunConfig = RunConfig()) -> Column:
    bd = F.col("new_birthdate")
    return (
        F.when(bd.isNull(), F.lit(Status.NONE))
        .when(F.col("patient_id").isNull(), F.lit(Status.FAILED_ID))
        .when(bd > run_date, F.lit(Status.FAILED_FUTURE))
        .when(F.year(bd) < run_cfg.min_birth_year, F.lit(Status.FAILED_PAST))
        .when(F.col("_has_person").isNull(), F.lit(Status.PENDING))
        .when(bd == F.col("_stored_birthdate"), F.lit(Status.SKIPPED))
        .otherwise(F.lit(Status.READY))
    )


def classify_batch(batch: DataFrame, masters: Masters, cfg: RunConfig = RunConfig(),
                   run_date: Column | None = None, small: bool | None = None) -> DataFrame:
    """Add ``patient_id``, ``candidates``, ``old_birthdate`` and the three statuses to a batch.

    ``batch`` holds ``art_id``, ``new_phone``, ``new_address`` and ``new_birthdate`` plus any
    other columns, which pass through. ``run_date`` may be a per-row column (for example the day
    each file was uploaded); it defaults to the date of ``cfg.run_ts``. The batch keeps its row
    count. ``small`` says the batch is within the broadcast limit (counted when not given).
    The resolved batch is checkpointed, as every lookup reads it.
    """
    if small is None:
        small = fits(batch, cfg.broadcast_max_rows)
    if run_date is None:
        run_date = F.lit(cfg.run_date).cast("date")
    base_cols = batch.columns
    # Every lookup below takes its keys from the resolved batch: keep it instead of resolving
    # once per lookup. The shared folder outlives lost executors, and Spark cleans it up.
    checkpoint_dir(batch.sparkSession)
    resolved = resolve_art_ids(batch, masters.identifiers, cfg, small).withColumn("_run_date", run_date).checkpoint()

    known = resolved.filter(F.col("patient_id").isNotNull()).withColumns({
        "_phone_key": text_key("new_phone"),
        "_addr_key": text_key(trim_spaces("new_address")),
    })
    known = match_flag(known, active_phone_keys(masters.attributes, cfg),
                        ["patient_id", "_phone_key"], "_phone_match", small)
    known = match_flag(known, active_address_keys(masters.addresses),
                        ["patient_id", "_addr_key"], "_addr_match", small)
    persons = restrict_to_keys(
        masters.persons.select(
            F.col("person_id").alias("patient_id"),
            F.col("birthdate").alias("_stored_birthdate"),
            F.lit(True).alias("_has_person"),
        ),
        known.select("patient_id"), ["patient_id"], small,
    )
    known = left_lookup(known, persons, ["patient_id"], small)
    unknown = resolved.filter(F.col("patient_id").isNull())
    judged = known.unionByName(unknown, allowMissingColumns=True)

    return judged.select(
        *base_cols,
        "patient_id",
        "candidates",
        F.when(F.col("_has_person"), format_day(F.col("_stored_birthdate"))).alias("old_birthdate"),
        phone_status(cfg).alias("phone_status"),
        address_status().alias("address_status"),
        birthdate_status(F.col("_run_date"), cfg).alias("birthdate_status"),
    )


def finalize_statuses(df: DataFrame) -> DataFrame:
    """Turn every 'ready for update' into 'updated successfully' (the run applies them all)."""
    return df.withColumns({
        c: F.when(F.col(c) == Status.READY, F.lit(Status.DONE)).otherwise(F.col(c))
        for c in STATUS_COLUMNS
    })
