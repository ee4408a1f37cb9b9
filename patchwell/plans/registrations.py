"""Bringing outreach registrations into the records: new people are added once, known ones recognised."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.functions.ids import stable_uuid
from patchwell.operators.linkage import address_match_key
from patchwell.operators.ranking import number_batch_rows
from patchwell.operators.registrations import REGISTRATION_IDENTIFIER, number_key, phone_digits
from patchwell.sources.sinks import add_missing_columns, write_snapshot
from patchwell.sources.tables import Masters


def _append(master: DataFrame, rows: DataFrame, id_column: str | None, order_by: list[str]) -> DataFrame:
    """``master`` with ``rows``, which take the ids after its highest one in the order given."""
    rows = rows.withColumn("uuid", stable_uuid(F.lit(id_column or "person"), *map(F.col, order_by)))
    if id_column:
        last = master.agg(F.max(id_column)).first()[0] or 0
        rows = number_batch_rows(rows, order_by, "_place").withColumn(id_column, F.col("_place") + F.lit(last))
    rows = add_missing_columns(rows, master.schema)
    return master.unionByName(rows.select([F.col(f.name).cast(f.dataType) for f in master.schema]))


def add_people(registrations: DataFrame, found: DataFrame, masters: Masters, cfg: RunConfig = RunConfig()) -> Masters:
    """The masters with everybody who had no record, under the ``first_id`` of ``found`` (see ``recognise``).

    Of several registrations of a person, the earliest that gives a phone, addresses or a birthdate counts
    for it; the address written first is the preferred one. A treatment number that somebody has already is
    not given again. Every registration's provisional id is kept as an identifier of its person, so that
    later runs know it.
    """
    rows = registrations.join(found, "person_id")
    given = F.filter("addresses", lambda a: address_match_key(a) != "")
    phone = F.when(phone_digits(F.col("phone")).isNotNull(), F.regexp_replace("phone", "[^0-9]", ""))

    def earliest(value):
        return F.min(F.when(value.isNotNull(), F.struct("registered_at", "person_id", value.alias("value"))))["value"]

    number = F.when(number_key(F.col("art_id")).isNotNull(), F.upper(F.trim("art_id")))
    new = rows.where("record_id IS NULL").groupBy("first_id").agg(
        F.min(F.struct("registered_at", "person_id", "registered_by", "location_id")).alias("_first"),
        earliest(F.col("birthdate")).alias("birthdate"), earliest(phone).alias("phone"),
        earliest(F.when(F.size(given) > 0, given)).alias("addresses"), earliest(number).alias("art_id")) \
        .select(F.col("first_id").alias("person_id"), "birthdate", "phone", "addresses", "art_id",
                F.col("_first.location_id").alias("location_id"), F.col("_first.registered_by").alias("creator"),
                F.col("_first.registered_at").alias("date_created"), F.lit(0).alias("voided")).checkpoint()
    made = ["person_id", "creator", "date_created", "voided"]

    people = new.select(*made, "birthdate", F.lit(0).alias("birthdate_estimated"), F.lit(0).alias("dead"))
    phones = new.where("phone IS NOT NULL").select(
        *made, F.col("phone").alias("value"), F.lit(cfg.phone_attribute_type).alias("person_attribute_type_id"))
    places = new.select(*made, F.posexplode("addresses").alias("_at", "address2")) \
        .groupBy(*made, address_match_key(F.col("address2")).alias("_key")).agg(F.min(F.struct("_at", "address2")).alias("_a")) \
        .select(*made, F.trim("_a.address2").alias("address2"), F.col("_a._at").alias("_at"), (F.col("_a._at") == 0).cast("int").alias("preferred"))

    taken = masters.identifiers.where((F.col("identifier_type") == cfg.identifier_type) & (F.col("voided") == 0)) \
        .select(number_key(F.col("identifier")).alias("_key"))
    treated = new.withColumn("_key", number_key(F.col("art_id"))).join(taken, "_key", "left_anti").where("_key IS NOT NULL") \
        .groupBy("_key").agg(F.min(F.struct("person_id", "art_id", "location_id", "date_created")).alias("n")) \
        .select(F.col("n.person_id").alias("patient_id"), F.col("n.art_id").alias("identifier"), F.lit(cfg.identifier_type).alias("identifier_type"),
                F.lit(1).alias("preferred"), "n.location_id", "n.date_created")
    known = masters.identifiers.where(F.col("identifier_type") == REGISTRATION_IDENTIFIER).select("identifier")
    provisional = rows.select(
        F.coalesce("record_id", "first_id").alias("patient_id"), F.col("person_id").cast("string").alias("identifier"),
        F.lit(REGISTRATION_IDENTIFIER).alias("identifier_type"), F.lit(0).alias("preferred"), "location_id",
        F.col("registered_at").alias("date_created")).join(known, "identifier", "left_anti")
    numbers = treated.unionByName(provisional).withColumn("voided", F.lit(0))
    return masters.with_tables(
        persons=_append(masters.persons, people, None, ["person_id"]),
        attributes=_append(masters.attributes, phones, "person_attribute_id", ["person_id"]),
        addresses=_append(masters.addresses, places, "person_address_id", ["person_id", "_at"]),
        identifiers=_append(masters.identifiers, numbers, "patient_identifier_id", ["identifier_type", "identifier"]))


def write_tables(masters: Masters, folder: str) -> None:
    """Write the four tables that ``add_people`` changes; a later run can read them from ``folder``."""
    tables = {"person": masters.persons, "patient_identifier": masters.identifiers,
              "person_attribute": masters.attributes, "person_address": masters.addresses}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda t: write_snapshot(tables[t], os.path.join(folder, f"{t}.parquet")), tables))
