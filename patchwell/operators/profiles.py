"""Data-quality profiles of the master tables: states that make corrections fail, skip or
multiply. Each is one filter-and-aggregate pass; aggregates combine partially before the
shuffle, so a person or value holding many rows does not overload one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.functions.text import address_text, text_key, trim_spaces


def _active_phones(attributes: DataFrame, cfg: RunConfig) -> DataFrame:
    return attributes.filter(
        (F.col("person_attribute_type_id") == cfg.phone_attribute_type) & (F.col("voided") == 0))


def _active_preferred(addresses: DataFrame) -> DataFrame:
    return addresses.filter((F.col("voided") == 0) & (F.col("preferred") == 1))


def _active_treatment_numbers(identifiers: DataFrame, cfg: RunConfig) -> DataFrame:
    return identifiers.filter(
        (F.col("identifier_type") == cfg.identifier_type) & (F.col("voided") == 0))


# ---------------------------------------------------------------- phones

def current_phones(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Every active phone attribute, whatever its value: what batch phones are compared against."""
    return _active_phones(attributes, cfg).select("person_attribute_id", "person_id", "value")


def invalid_active_phones(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Active phones a batch would reject, or that are not all digits: blank, length, prefix,
    non-digit (first that applies; the value is judged trimmed of spaces)."""
    t = trim_spaces("value")
    reason = (
        F.when(F.col("value").isNull() | (t == ""), F.lit("blank"))
        .when(F.octet_length(t) != cfg.phone_length, F.lit("length"))
        .when(~t.startswith(cfg.phone_prefix), F.lit("prefix"))
        .when(~t.rlike("^[0-9]*$"), F.lit("non-digit"))
    )
    return (
        _active_phones(attributes, cfg)
        .select("person_attribute_id", "person_id", "value", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def shared_phone_numbers(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Phone numbers active for two or more different persons."""
    return (
        _active_phones(attributes, cfg)
        .select("person_id", trim_spaces("value").alias("phone"))
        .filter(F.col("phone").isNotNull() & (F.col("phone") != ""))
        .groupBy("phone")
        .agg(F.count_distinct("person_id").alias("persons"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("persons") >= 2)
    )


def phone_prefix_counts(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Valid active phones (trimmed, 11 digits starting with 0) counted by four-character prefix."""
    t = trim_spaces("value")
    valid = (F.length(t) == cfg.phone_length) & t.startswith(cfg.phone_prefix) & t.rlike("^[0-9]+$")
    return (
        _active_phones(attributes, cfg)
        .filter(valid)
        .groupBy(F.substring(t, 1, 4).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("phones"), F.count_distinct("person_id").alias("persons"))
    )


def persons_multiple_active_phones(attributes: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Persons with more than one active phone, and how many distinct values they hold."""
    return (
        _active_phones(attributes, cfg)
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("active_phones"),
            F.count_distinct(F.lower(trim_spaces("value"))).alias("distinct_values"),
        )
        .filter(F.col("active_phones") >= 2)
    )


# ---------------------------------------------------------------- addresses

def current_addresses(addresses: DataFrame) -> DataFrame:
    """Every active preferred address with the trimmed line batch addresses are compared against."""
    return _active_preferred(addresses).select(
        "person_address_id", "person_id", trim_spaces(address_text()).alias("current_address"))


def persons_multiple_preferred_addresses(addresses: DataFrame) -> DataFrame:
    return (
        _active_preferred(addresses)
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("preferred_addresses"))
        .filter(F.col("preferred_addresses") >= 2)
    )


def voided_preferred_addresses(addresses: DataFrame) -> DataFrame:
    """Retired rows still marked preferred; each multiplies the rows appended on an update."""
    return (
        addresses.filter((F.col("voided") == 1) & (F.col("preferred") == 1))
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("date_voided").alias("latest_date_voided"))
    )


def address_locality_gaps(addresses: DataFrame) -> DataFrame:
    """Missing locality parts of active preferred addresses, per country as stored."""
    return _active_preferred(addresses).groupBy("country").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count_if(F.col("city_village").isNull()).alias("missing_city"),
        F.count_if(F.col("state_province").isNull()).alias("missing_state"),
    )


def address_line_layout(addresses: DataFrame) -> DataFrame:
    """Active preferred addresses counted by which lines hold text."""
    a1, a2 = F.col("address1"), F.col("address2")
    layout = (
        F.when(a1.isNull() & a2.isNull(), F.lit("neither"))
        .when(a2.isNull(), F.lit("address1 only"))
        .when((a2 == "") & a1.isNotNull(), F.lit("address2 empty"))
        .when(a1.isNull(), F.lit("address2 only"))
        .otherwise(F.lit("both"))
    )
    return _active_preferred(addresses).groupBy(layout.alias("layout")).agg(
        F.count(F.lit(1)).alias("addresses"))


def over_long_master_text(addresses: DataFrame, max_chars: int = 255) -> DataFrame:
    """Address rows whose line is longer than a batch may carry (in characters)."""
    l1, l2 = F.length("address1"), F.length("address2")
    return (
        addresses.filter((l1 > max_chars) | (l2 > max_chars))
        .select("person_address_id", "person_id", F.greatest(l1, l2).cast("int").alias("longest"))
    )


# ---------------------------------------------------------------- persons and identifiers

def implausible_birthdates(persons: DataFrame, reference_date: str = "2025-07-01",
                           cfg: RunConfig = RunConfig()) -> DataFrame:
    """Living records whose birthdate is missing, after the reference date or before 1900."""
    bd = F.col("birthdate")
    reason = (
        F.when(bd.isNull(), F.lit("missing"))
        .when(bd > F.lit(reference_date).cast("date"), F.lit("future"))
        .when(F.year(bd) < cfg.min_birth_year, F.lit("too old"))
    )
    return (
        persons.filter(F.col("voided") == 0)
        .select("person_id", "birthdate", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def identifier_format_variants(identifiers: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Active treatment numbers stored with stray case or spaces."""
    x = F.col("identifier")
    canonical = F.upper(trim_spaces(x))
    kind = (
        F.when(trim_spaces(x) == x, F.lit("case"))
        .when(F.upper(x) == x, F.lit("space"))
        .otherwise(F.lit("both"))
    )
    return (
        _active_treatment_numbers(identifiers, cfg)
        .filter(x != canonical)
        .select("patient_identifier_id", "patient_id", "identifier", kind.alias("kind"))
    )


def ambiguous_treatment_numbers(identifiers: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Active treatment numbers (compared as batches compare them) naming several patients."""
    return (
        _active_treatment_numbers(identifiers, cfg)
        .groupBy(text_key("identifier").alias("identifier_key"))
        .agg(F.count_distinct("patient_id").alias("patients"),
             F.min("patient_id").alias("lowest_patient_id"))
        .filter(F.col("patients") >= 2)
    )


def identifiers_without_person(identifiers: DataFrame, persons: DataFrame,
                               cfg: RunConfig = RunConfig()) -> DataFrame:
    """Active treatment numbers whose patient has no person row (birthdates stay pending)."""
    return (
        _active_treatment_numbers(identifiers, cfg)
        .join(persons.select(F.col("person_id").alias("patient_id")), "patient_id", "left_anti")
        .select("patient_identifier_id", "patient_id", "identifier")
    )


def persons_without_treatment_number(persons: DataFrame, identifiers: DataFrame,
                                     cfg: RunConfig = RunConfig()) -> DataFrame:
    """Living records no batch line can reach, with their count of other active identifiers."""
    active = identifiers.filter(F.col("voided") == 0)
    per_person = active.groupBy(F.col("patient_id").alias("person_id")).agg(
        F.count_if(F.col("identifier_type") == cfg.identifier_type).alias("_treatment"),
        F.count_if(F.col("identifier_type") != cfg.identifier_type).alias("other_identifiers"),
    )
    return (
        persons.filter(F.col("voided") == 0)
        .select("person_id")
        .join(per_person, "person_id", "left")
        .filter(F.coalesce(F.col("_treatment"), F.lit(0)) == 0)
        .select("person_id", F.coalesce(F.col("other_identifiers"), F.lit(0)).cast("long").alias("other_identifiers"))
    )


def contact_snapshot(persons: DataFrame, identifiers: DataFrame, attributes: DataFrame,
                     addresses: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """One row per person: treatment number, current phone and address, birthdate, and how many
    active phones and preferred addresses there are. Each part is one per-person aggregate; all
    three come out partitioned by person, so the final joins shuffle only the person table."""
    ids = _active_treatment_numbers(identifiers, cfg).groupBy(F.col("patient_id").alias("person_id")).agg(
        F.min_by("identifier", "patient_identifier_id").alias("art_id"))
    phones = _active_phones(attributes, cfg).groupBy("person_id").agg(
        F.max_by("value", F.struct("date_created", "person_attribute_id")).alias("phone"),
        F.count(F.lit(1)).alias("active_phones"))
    addrs = _active_preferred(addresses).groupBy("person_id").agg(
        F.max_by(trim_spaces(address_text()), F.struct("date_created", "person_address_id")).alias("address"),
        F.count(F.lit(1)).alias("active_addresses"))
    return (
        persons.select("person_id", "birthdate")
        .join(ids, "person_id", "left")
        .join(phones, "person_id", "left")
        .join(addrs, "person_id", "left")
        .select(
            "person_id", "art_id", "phone", "address", "birthdate",
            F.coalesce(F.col("active_phones"), F.lit(0)).cast("long").alias("active_phones"),
            F.coalesce(F.col("active_addresses"), F.lit(0)).cast("long").alias("active_addresses"),
        )
    )
