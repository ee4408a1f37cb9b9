"""Reading the version history of phones and addresses.

"Latest per person" is computed with an aggregate of an ordered struct, not a window: partial
aggregation runs before the shuffle, so one person holding a large share of all rows costs one
small partial row per task instead of one huge sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.functions.text import address_text


def _latest_retired(rows: DataFrame, text_col: str) -> DataFrame:
    """Per person, the row with the latest ``date_voided`` (NULL dates last), ties broken by the
    text descending with NULL text last."""
    best = F.max(F.struct(
        F.col("date_voided").isNotNull().alias("has_date"),
        F.col("date_voided").alias("date_voided"),
        F.col(text_col).isNotNull().alias("has_text"),
        F.col(text_col).alias("text"),
    ))
    return rows.groupBy("person_id").agg(best.alias("_m")).select(
        "person_id",
        F.col("_m.text").alias("old_value"),
        F.col("_m.date_voided").alias("date_voided"),
    )


def retired_phones(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    return attributes.filter(
        (F.col("person_attribute_type_id") == cfg.phone_attribute_type) & (F.col("voided") == 1)
    )


def last_retired_phone(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """``(person_id, old_value, date_voided)``: each person's most recently retired phone."""
    return _latest_retired(retired_phones(attributes, cfg).select("person_id", "value", "date_voided"), "value")


def last_retired_address(addresses: DataFrame) -> DataFrame:
    """``(person_id, old_value, date_voided)``: text (untrimmed) of each person's most recently
    retired address, preferred or not."""
    rows = addresses.filter(F.col("voided") == 1).select(
        "person_id", address_text().alias("text"), "date_voided")
    return _latest_retired(rows, "text")


def _phones(attributes: DataFrame, cfg: RunConfig) -> DataFrame:
    return attributes.filter(F.col("person_attribute_type_id") == cfg.phone_attribute_type)


def phone_validity_intervals(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Each phone version with its validity interval and its number within the person.

    ``valid_to`` is the retirement time of a retired row (possibly unknown) and open for an
    active one. Version numbers come from a skew-balanced ranking, not a per-person window.
    """
    from patchwell.operators.ranking import row_number_within

    rows = _phones(attributes, cfg).select(
        "person_attribute_id", "person_id", "value",
        F.col("date_created").alias("valid_from"),
        F.when(F.col("voided") == 1, F.col("date_voided")).alias("valid_to"),
        (F.col("voided") == 0).alias("is_current"),
    )
    return row_number_within(rows, ["person_id"], ["valid_from", "person_attribute_id"], "version",
                             max_broadcast_rows=cfg.broadcast_max_rows)


def address_validity_intervals(addresses: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Each address version with its text, validity interval and number within the person."""
    from patchwell.operators.ranking import row_number_within

    rows = addresses.select(
        "person_address_id", "person_id", address_text().alias("text"), "preferred",
        F.col("date_created").alias("valid_from"),
        F.when(F.col("voided") == 1, F.col("date_voided")).alias("valid_to"),
    )
    return row_number_within(rows, ["person_id"], ["valid_from", "person_address_id"], "version",
                             max_broadcast_rows=cfg.broadcast_max_rows)


def phones_as_of(attributes: DataFrame, instant: str = "2024-01-01 00:00:00",
                 cfg: RunConfig = RunConfig()) -> DataFrame:
    """Phones as they stood at ``instant``: created by then and not yet retired."""
    a = F.lit(instant).cast("timestamp_ntz")
    still_valid = (F.col("voided") == 0) | ((F.col("voided") == 1) & (F.col("date_voided") > a))
    return _phones(attributes, cfg).filter((F.col("date_created") <= a) & still_valid).select(
        "person_attribute_id", "person_id", "value")


def phone_changes_by_month(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Phone versions created and retired per calendar month, with persons changed."""
    phones = _phones(attributes, cfg)
    events = phones.select(
        "person_id",
        F.inline(F.array(
            F.struct(F.date_format("date_created", "yyyy-MM").alias("month"), F.lit(True).alias("created")),
            F.struct(F.when(F.col("voided") == 1, F.date_format("date_voided", "yyyy-MM")).alias("month"),
                     F.lit(False).alias("created")),
        )),
    ).filter(F.col("month").isNotNull())
    return events.groupBy("month").agg(
        F.count_if(F.col("created")).alias("created"),
        F.count_if(~F.col("created")).alias("retired"),
        F.count_distinct(F.when(~F.col("created"), F.col("person_id"))).alias("persons_changed"),
    )


def most_changed_phones(attributes: DataFrame, top: int = 100, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The persons whose phone was replaced most often (a top-k report; ties by person id)."""
    from pyspark.sql import Window

    counts = retired_phones(attributes, cfg).groupBy("person_id").agg(F.count(F.lit(1)).alias("retired"))
    leaders = counts.orderBy(F.col("retired").desc(), "person_id").limit(top)
    # The window runs over the ``top`` rows kept, not over the table.
    return leaders.select(
        F.row_number().over(Window.orderBy(F.col("retired").desc(), "person_id")).alias("rank"),
        "person_id", "retired",
    )


def void_reason_mismatch(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Retired phones whose reason names a new value the person never had as a phone."""
    from patchwell.config import VOID_REASON_PREFIX

    phones = _phones(attributes, cfg)
    claims = retired_phones(attributes, cfg).filter(
        F.col("void_reason").startswith(VOID_REASON_PREFIX)
    ).select(
        "person_attribute_id", "person_id",
        F.expr(f"substring(void_reason, {len(VOID_REASON_PREFIX) + 1})").alias("claimed"),
    )
    held = phones.select("person_id", F.col("value").alias("claimed")).filter(F.col("claimed").isNotNull())
    return claims.join(held, ["person_id", "claimed"], "left_anti").select(
        "person_attribute_id", "person_id", "claimed")


def retirement_ties(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Persons whose latest phone retirement time is shared by two or more rows."""
    per_time = (
        retired_phones(attributes, cfg).filter(F.col("date_voided").isNotNull())
        .groupBy("person_id", "date_voided").agg(F.count(F.lit(1)).alias("_n"))
    )
    latest = per_time.groupBy("person_id").agg(
        F.max_by(F.struct("date_voided", "_n"), "date_voided").alias("_m"))
    return latest.select(
        "person_id",
        F.col("_m.date_voided").alias("latest_date_voided"),
        F.col("_m._n").alias("tied_rows"),
    ).filter(F.col("tied_rows") >= 2)


def phone_history_depth(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """How many persons have exactly n phone versions, for every n that occurs."""
    return (
        _phones(attributes, cfg).groupBy("person_id").agg(F.count(F.lit(1)).alias("versions"))
        .groupBy("versions").agg(F.count(F.lit(1)).alias("persons"))
    )


def _retired_rows(attributes: DataFrame, addresses: DataFrame) -> DataFrame:
    return (
        attributes.filter(F.col("voided") == 1).select(
            F.lit("person_attribute").alias("source"),
            F.col("person_attribute_id").alias("row_id"), "person_id", "voided_by", "date_voided")
        .unionByName(addresses.filter(F.col("voided") == 1).select(
            F.lit("person_address").alias("source"),
            F.col("person_address_id").alias("row_id"), "person_id", "voided_by", "date_voided"))
    )


def retired_without_date(attributes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Retired rows lacking a retirement time, which breaks latest-retired lookups."""
    return _retired_rows(attributes, addresses).filter(F.col("date_voided").isNull()).select(
        "source", "row_id", "person_id")


def retirements_by_user_day(attributes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Retirements per acting user and day, from both versioned tables."""
    return (
        _retired_rows(attributes, addresses).filter(F.col("date_voided").isNotNull())
        .groupBy("voided_by", F.to_date("date_voided").alias("day"))
        .agg(F.count_if(F.col("source") == "person_attribute").alias("attribute_rows"),
             F.count_if(F.col("source") == "person_address").alias("address_rows"))
    )


def master_changes_since(attributes: DataFrame, addresses: DataFrame,
                         watermark: str = "2025-01-01 00:00:00") -> DataFrame:
    """Versioned rows created, changed or retired after ``watermark``, with their last change.

    The largest ``last_change`` of the result is the next watermark.
    """
    w = F.lit(watermark).cast("timestamp_ntz")

    def changed(df: DataFrame, source: str, id_col: str) -> DataFrame:
        last = F.greatest("date_created", "date_changed", "date_voided")
        return df.filter(
            (F.col("date_created") > w) | (F.col("date_changed") > w) | (F.col("date_voided") > w)
        ).select(F.lit(source).alias("source"), F.col(id_col).alias("row_id"), "person_id",
                 last.alias("last_change"))

    return changed(attributes, "person_attribute", "person_attribute_id").unionByName(
        changed(addresses, "person_address", "person_address_id"))
