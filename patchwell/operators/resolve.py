"""Resolve a batch's external treatment numbers to patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.functions.text import is_blank, text_key
from patchwell.operators.joins import fits, left_lookup, restrict_to_keys

ART_KEY = "_art_key"


def active_treatment_numbers(identifiers: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Active identifiers of the treatment-number type, keyed for matching."""
    return identifiers.filter(
        (F.col("identifier_type") == cfg.identifier_type) & (F.col("voided") == 0)
    ).select(text_key("identifier").alias(ART_KEY), "patient_id")


def identifier_lookup(identifiers: DataFrame, batch_keys: DataFrame | None = None,
                      cfg: RunConfig = RunConfig(), small: bool = False) -> DataFrame:
    """One row per treatment-number key: the lowest patient it names and how many it names.

    With ``batch_keys`` the identifiers are first cut down to the keys the batch uses.
    """
    ids = active_treatment_numbers(identifiers, cfg)
    if batch_keys is not None:
        ids = restrict_to_keys(ids, batch_keys, [ART_KEY], small)
    return ids.groupBy(ART_KEY).agg(
        F.min("patient_id").alias("patient_id"),
        F.count_distinct("patient_id").alias("candidates"),
    )


def resolve_art_ids(batch: DataFrame, identifiers: DataFrame, cfg: RunConfig = RunConfig(),
                    small: bool | None = None) -> DataFrame:
    """Add ``patient_id`` (lowest candidate, NULL if none) and ``candidates`` to every batch row.

    Matching ignores case and trailing spaces; leading spaces count. The batch keeps its row
    count: the lookup has one row per key. ``small`` says the batch is within the broadcast
    limit (counted when not given).
    """
    if small is None:
        small = fits(batch, cfg.broadcast_max_rows)
    keyed = batch.withColumn(ART_KEY, text_key("art_id"))
    lookup = identifier_lookup(identifiers, keyed.select(ART_KEY), cfg, small)
    return (
        left_lookup(keyed, lookup, [ART_KEY], small)
        .withColumn("candidates", F.coalesce(F.col("candidates"), F.lit(0).cast("long")))
        .drop(ART_KEY)
    )


def unresolved_art_ids(batch: DataFrame, identifiers: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Why a batch line names no patient: 'blank', 'voided', 'other type' or 'unknown'."""
    small = fits(batch, cfg.broadcast_max_rows)
    resolved = resolve_art_ids(batch, identifiers, cfg, small)
    missing = resolved.filter(F.col("patient_id").isNull()).withColumn(ART_KEY, text_key("art_id"))
    ids = identifiers.select(
        text_key("identifier").alias(ART_KEY),
        ((F.col("identifier_type") == cfg.identifier_type) & (F.col("voided") == 1)).alias("_voided"),
        ((F.col("identifier_type") != cfg.identifier_type) & (F.col("voided") == 0)).alias("_other"),
    ).filter(F.col("_voided") | F.col("_other"))
    ids = restrict_to_keys(ids, missing.select(ART_KEY), [ART_KEY], small)
    flags = ids.groupBy(ART_KEY).agg(
        F.max(F.col("_voided").cast("int")).alias("_voided"),
        F.max(F.col("_other").cast("int")).alias("_other"),
    )
    out = left_lookup(missing, flags, [ART_KEY], small)
    reason = (
        F.when(is_blank("art_id"), F.lit("blank"))
        .when(F.col("_voided") == 1, F.lit("voided"))
        .when(F.col("_other") == 1, F.lit("other type"))
        .otherwise(F.lit("unknown"))
    )
    return out.select("file_id", "line_no", "art_id", reason.alias("reason"))
