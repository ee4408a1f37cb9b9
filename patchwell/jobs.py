"""Ready-to-run jobs: each reads the tables of one folder and returns its result DataFrame.

Every function takes ``(spark, tables_dir)``. Jobs that apply corrections write their staging
rows, reports and master snapshots under the session's shared work folder (``spark.patchwell.workDir``,
else below ``spark.checkpoint.dir``) and return what they wrote. Each has a fixed place there, in which a
complete run replaces the last one.
Inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.config import RunConfig, Status
from patchwell.functions.text import trim_spaces
from patchwell.operators import classify as classify_ops
from patchwell.operators import history, linkage, profiles, resolve, sites, sketches, uploads, versioning
from patchwell.operators.joins import fits, lookup_join
from patchwell.operators.registrations import recognise
from patchwell.operators.reports import (
    activity_by_day,
    complete_summaries,
    filter_report_period,
    sorted_report,
    summary_by_field,
)
from patchwell.plans import backlog
from patchwell.plans import files as file_plans
from patchwell.plans import registrations as registration_plans
from patchwell.plans.run import apply_upload_file as run_upload_file
from patchwell.plans.run import stage_batch
from patchwell.session import checkpoint_dir, fixed_dir, new_folder, new_run_dir
from patchwell.sources import upload_lines as loader
from patchwell.sources.sinks import (
    QUARANTINE_SCHEMA,
    add_missing_columns,
    publish,
    replace_table,
    write_correction_files,
)
from patchwell.sources.tables import masters_state, read_masters, read_table, stream_source

CFG = RunConfig()


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_lines")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_files")


# ------------------------------------------------------------------ loading

def load_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed batch rows of every uploaded file, one per accepted data line."""
    return loader.load_upload_lines(_lines(spark, tables_dir), CFG)


def quarantine_upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused data lines with their raw fields and one reason, written to a quarantine table."""
    rejects = add_missing_columns(loader.quarantine_upload_rejects(_lines(spark, tables_dir), CFG),
                                  QUARANTINE_SCHEMA)
    return replace_table(rejects, new_run_dir(spark, "quarantine") + "/quarantine")


def resolve_art_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted line's patient (lowest candidate) and number of candidate patients."""
    batch = load_upload_lines(spark, tables_dir)
    ids = read_table(spark, tables_dir, "patient_identifier")
    return resolve.resolve_art_ids(batch, ids, CFG).select("file_id", "line_no", "patient_id", "candidates")


def unresolved_art_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines naming no patient, with why: blank, voided, other type or unknown."""
    batch = load_upload_lines(spark, tables_dir)
    return resolve.unresolved_art_ids(batch, read_table(spark, tables_dir, "patient_identifier"), CFG)


# ------------------------------------------------------------------ classification

CLASSIFY_COLUMNS = ("file_id", "line_no", "patient_id", "phone_status", "address_status",
                    "birthdate_status", "old_birthdate")


def classify_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-only preview of every accepted line against the masters as given (run date default)."""
    batch = load_upload_lines(spark, tables_dir)
    masters = read_masters(spark, tables_dir, with_facilities=False)
    return classify_ops.classify_batch(batch, masters, CFG).select(*CLASSIFY_COLUMNS)


def _classified_finalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = load_upload_lines(spark, tables_dir)
    masters = read_masters(spark, tables_dir, with_facilities=False)
    return classify_ops.finalize_statuses(classify_ops.classify_batch(batch, masters, CFG))


def _supplied_fields(df: DataFrame) -> DataFrame:
    """One row per supplied field: ``file_id, patient_id, update_type, status``."""
    from patchwell.functions.text import not_blank

    fields = F.array(
        F.struct(F.lit("Phone").alias("update_type"), F.col("phone_status").alias("status"),
                 not_blank("new_phone").alias("_s")),
        F.struct(F.lit("Address").alias("update_type"), F.col("address_status").alias("status"),
                 not_blank("new_address").alias("_s")),
        F.struct(F.lit("Birthdate").alias("update_type"), F.col("birthdate_status").alias("status"),
                 F.col("new_birthdate").isNotNull().alias("_s")),
    )
    return df.select("file_id", "line_no", "patient_id", F.inline(fields)).filter("_s").drop("_s")


def failure_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each failure status occurs per field across all uploads."""
    batch = load_upload_lines(spark, tables_dir)
    masters = read_masters(spark, tables_dir, with_facilities=False)
    classified = classify_ops.classify_batch(batch, masters, CFG)
    fields = F.array(*[
        F.struct(F.lit(kind).alias("update_type"), F.col(col).alias("status"))
        for kind, col in (("Phone", "phone_status"), ("Address", "address_status"),
                          ("Birthdate", "birthdate_status"))
    ])
    return (
        classified.select("file_id", "patient_id", F.inline(fields))
        .filter(F.col("status").startswith("failed"))
        .groupBy("update_type", "status")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def failure_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of supplied fields that fail, per uploading site."""
    fields = _supplied_fields(_classified_finalized(spark, tables_dir))
    per_file = fields.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("supplied"),
        F.count_if(F.col("status").startswith("failed")).alias("failed"),
    )
    files = _files(spark, tables_dir).select("file_id", "location_id")
    per_location = (
        files.join(per_file, "file_id", "left")
        .groupBy("location_id")
        .agg(F.coalesce(F.sum("supplied"), F.lit(0)).cast("long").alias("supplied"),
             F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"))
    )
    names = read_table(spark, tables_dir, "facility").select("location_id", "name")
    return lookup_join(per_location, names, "location_id", "left", fits(names, CFG.broadcast_max_rows)).select(
        "location_id", "name", "supplied", "failed",
        F.when(F.col("supplied") > 0, F.col("failed") / F.col("supplied")).alias("failure_rate"),
    )


def unchanged_share_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, how many supplied values already matched the record."""
    classified = _classified_finalized(spark, tables_dir)
    lines = classified.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    fields = _supplied_fields(classified).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("supplied"),
        F.count_if(F.col("status") == Status.SKIPPED).alias("unchanged"),
    )
    out = lines.join(fields, "file_id", "left").select(
        "file_id", "lines",
        F.coalesce(F.col("supplied"), F.lit(0)).cast("long").alias("supplied"),
        F.coalesce(F.col("unchanged"), F.lit(0)).cast("long").alias("unchanged"),
    )
    return out.withColumn(
        "unchanged_share", F.when(F.col("supplied") > 0, F.col("unchanged") / F.col("supplied")))


def accepted_phones_not_all_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones that a run accepts although they hold something other than digits between outer spaces."""
    accepted = F.col("phone_status").isin(Status.READY, Status.SKIPPED)
    masters = read_masters(spark, tables_dir, with_facilities=False)
    return classify_ops.classify_batch(load_upload_lines(spark, tables_dir), masters, CFG).filter(
        accepted & trim_spaces("new_phone").rlike("[^0-9]")).select(
        "file_id", "line_no", "patient_id", "new_phone", "phone_status")


def summary_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three per-field summary rows for every file, each judged alone at its upload day."""
    masters = read_masters(spark, tables_dir, with_facilities=False)
    staged = file_plans.classify_each_file(_lines(spark, tables_dir), _files(spark, tables_dir), masters, CFG)
    return complete_summaries(summary_by_field(staged, ["file_id"]), _lines(spark, tables_dir).select("file_id"))


def activity_by_day_range(spark: SparkSession, tables_dir: str, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """Outcome counts per processing day and field over the reports of every file's run."""
    masters = read_masters(spark, tables_dir, with_facilities=False)
    files, lines = _files(spark, tables_dir), _lines(spark, tables_dir)
    if start is not None or end is not None:
        files = filter_report_period(files, start, end, "uploaded_at")
        lines = lookup_join(lines, files.select("file_id"), "file_id", "left_semi", fits(files, CFG.broadcast_max_rows))
    return activity_by_day(file_plans.report_rows_each_file(lines, files, masters, CFG))


def correction_outcomes_by_uploader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of every file's run (each alone, at its upload time) per uploading user and field."""
    from patchwell.operators.reports import outcomes_by_uploader

    masters = read_masters(spark, tables_dir, with_facilities=False)
    files = _files(spark, tables_dir)
    rows = file_plans.report_rows_each_file(_lines(spark, tables_dir), files, masters, CFG)
    return outcomes_by_uploader(rows, files)


# ------------------------------------------------------------------ one file's run

def _place(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The fixed folder of a job's results on these masters; ``sinks.published`` lists those that count."""
    return fixed_dir(spark, f"{name}-{masters_state(spark, tables_dir)}")


def _apply_first_file(spark: SparkSession, tables_dir: str, name: str, **options):
    """Run the earliest file; its tables replace those of the job's last run once all are written."""
    file_id = file_plans.first_upload(_files(spark, tables_dir))
    place = _place(spark, tables_dir, name)
    result = run_upload_file(spark, _lines(spark, tables_dir), file_id, read_masters(spark, tables_dir), CFG,
                             out_dir=new_folder(place), **options)
    publish(spark, place, result.out_dir)
    return result


def _first_file_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of the earliest file's run, without applying them."""
    lines = _lines(spark, tables_dir).filter(F.col("file_id") == F.lit(file_plans.first_upload(_files(spark, tables_dir))))
    checkpoint_dir(spark)
    return stage_batch(loader.accepted_rows(loader.parse_lines(lines, CFG)), read_masters(spark, tables_dir), CFG).checkpoint()


def _new_snapshot(spark: SparkSession, tables_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Write one table as a new snapshot, which replaces the job's last one when it is complete."""
    place = _place(spark, tables_dir, name)
    folder = new_folder(place)
    stored = replace_table(table, folder)
    publish(spark, place, folder)
    return stored


def apply_upload_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the earliest uploaded file as one run; returns its staging rows."""
    return _apply_first_file(spark, tables_dir, "apply_upload_file").staging


def version_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phone attribute table after applying the earliest uploaded file."""
    after = _new_snapshot(spark, tables_dir, "version_phones", versioning.version_phones(
        read_table(spark, tables_dir, "person_attribute"), _first_file_staging(spark, tables_dir), CFG))
    leading = ["person_attribute_id", "person_id", "value", "person_attribute_type_id", "creator",
               "date_created", "changed_by", "date_changed", "voided", "voided_by", "date_voided",
               "uuid", "void_reason"]
    return after.select(*[c for c in leading if c in after.columns],
                        *[c for c in after.columns if c not in leading])


def overwrite_birthdates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person table after applying the earliest uploaded file."""
    return _new_snapshot(spark, tables_dir, "overwrite_birthdates", versioning.overwrite_birthdates(
        read_table(spark, tables_dir, "person"), _first_file_staging(spark, tables_dir), CFG))


def _version_addresses(spark: SparkSession, tables_dir: str, name: str, locality: str) -> DataFrame:
    defaults = versioning.default_locality(read_table(spark, tables_dir, "facility"), CFG)
    return _new_snapshot(spark, tables_dir, name, versioning.version_addresses(
        read_table(spark, tables_dir, "person_address"), _first_file_staging(spark, tables_dir), defaults, CFG, locality))


def version_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address table after applying the earliest uploaded file, locality as written."""
    return _version_addresses(spark, tables_dir, "version_addresses", "as_written")


def version_addresses_carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses appended when the old locality is carried forward: one per success."""
    after = _version_addresses(spark, tables_dir, "version_addresses_carry_forward", "carry_forward")
    return after.filter(F.col("date_created") == versioning.run_ts(CFG)).filter(
        F.col("person_address_id").isNull()
    ).select("person_id", "address2", "city_village", "state_province", "country", "preferred", "voided")


def apply_upload_file_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended when only each patient's last successful line counts."""
    staging = _apply_first_file(spark, tables_dir, "apply_upload_file_last_wins",
                                duplicates="last_wins").staging
    phones = versioning.last_done_lines(staging, "phone_status", "new_phone").select(
        F.lit("Phone").alias("update_type"), "patient_id", F.col("line_no").cast("int"),
        F.col("new_phone").alias("value"))
    addresses = versioning.last_done_lines(staging, "address_status", "new_address").select(
        F.lit("Address").alias("update_type"), "patient_id", F.col("line_no").cast("int"),
        F.col("new_address").alias("value"))
    return phones.unionByName(addresses)


def run_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail report of the earliest file's run, in reading order."""
    return sorted_report(_apply_first_file(spark, tables_dir, "run_detail_report").detail)


def run_summary_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and outcomes per field of the earliest file's run: always three rows."""
    return summary_by_field(_first_file_staging(spark, tables_dir))


def rerun_batch_is_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses of a second run of the earliest file on the masters its first run left."""
    first = _apply_first_file(spark, tables_dir, "rerun_batch_is_noop")
    batch = first.staging.select("file_id", "line_no", "art_id", "new_phone", "new_address", "new_birthdate")
    second = classify_ops.finalize_statuses(classify_ops.classify_batch(batch, first.masters, CFG))
    return second.select("file_id", "line_no", "phone_status", "address_status", "birthdate_status")


# ------------------------------------------------------------------ history

def last_retired_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's most recently retired phone value."""
    return history.last_retired_phone(read_table(spark, tables_dir, "person_attribute"), CFG)


def last_retired_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's most recently retired address text, preferred or not."""
    return history.last_retired_address(read_table(spark, tables_dir, "person_address"))


def phone_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone versions as validity intervals, numbered within each person."""
    return history.phone_validity_intervals(read_table(spark, tables_dir, "person_attribute"), CFG)


def address_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address versions as validity intervals, numbered within each person."""
    return history.address_validity_intervals(read_table(spark, tables_dir, "person_address"), CFG)


def phones_as_of(spark: SparkSession, tables_dir: str, instant: str = "2024-01-01 00:00:00") -> DataFrame:
    """Every person's phones as they stood at a past instant."""
    return history.phones_as_of(read_table(spark, tables_dir, "person_attribute"), instant, CFG)


def phone_changes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of phone versions created and retired."""
    return history.phone_changes_by_month(read_table(spark, tables_dir, "person_attribute"), CFG)


def most_changed_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 persons whose phone was replaced most often."""
    return history.most_changed_phones(read_table(spark, tables_dir, "person_attribute"), 100, CFG)


def void_reason_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retired phones whose reason names a value the person never had."""
    return history.void_reason_mismatch(read_table(spark, tables_dir, "person_attribute"), CFG)


def retirement_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose latest phone retirement time is shared by several rows."""
    return history.retirement_ties(read_table(spark, tables_dir, "person_attribute"), CFG)


def phone_history_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of phone versions per person."""
    return history.phone_history_depth(read_table(spark, tables_dir, "person_attribute"), CFG)


def retired_without_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retired attribute and address rows without a retirement time."""
    return history.retired_without_date(read_table(spark, tables_dir, "person_attribute"),
                                        read_table(spark, tables_dir, "person_address"))


def retirements_by_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retirements per acting user and day across phones and addresses."""
    return history.retirements_by_user_day(read_table(spark, tables_dir, "person_attribute"),
                                           read_table(spark, tables_dir, "person_address"))


def master_changes_since(spark: SparkSession, tables_dir: str,
                         watermark: str = "2025-01-01 00:00:00") -> DataFrame:
    """Versioned rows changed after the watermark; the next watermark is stored beside them."""
    changes = history.master_changes_since(read_table(spark, tables_dir, "person_attribute"),
                                           read_table(spark, tables_dir, "person_address"), watermark)
    out = new_run_dir(spark, "master_changes_since")
    stored = replace_table(changes, out + "/changes")
    stored.agg(F.max("last_change").alias("next_watermark")).write.mode("overwrite").parquet(out + "/watermark")
    return stored


# ------------------------------------------------------------------ master-data profiles

def _attributes(spark, tables_dir):
    return read_table(spark, tables_dir, "person_attribute")


def _addresses(spark, tables_dir):
    return read_table(spark, tables_dir, "person_address")


def _identifiers(spark, tables_dir):
    return read_table(spark, tables_dir, "patient_identifier")


def _persons(spark, tables_dir):
    return read_table(spark, tables_dir, "person")


def current_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active phone attribute: what batch phones are compared against."""
    return profiles.current_phones(_attributes(spark, tables_dir), CFG)


def current_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active preferred address with its compared line."""
    return profiles.current_addresses(_addresses(spark, tables_dir))


def invalid_active_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored active phones a batch would reject or that are not all digits."""
    return profiles.invalid_active_phones(_attributes(spark, tables_dir), CFG)


def shared_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers active for several persons."""
    return profiles.shared_phone_numbers(_attributes(spark, tables_dir), CFG)


def phone_prefix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons and phones per network prefix of valid active phones."""
    return profiles.phone_prefix_counts(_attributes(spark, tables_dir), CFG)


def persons_multiple_active_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with more than one active phone."""
    return profiles.persons_multiple_active_phones(_attributes(spark, tables_dir), CFG)


def persons_multiple_preferred_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with more than one active preferred address."""
    return profiles.persons_multiple_preferred_addresses(_addresses(spark, tables_dir))


def voided_preferred_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retired addresses still marked preferred, per person."""
    return profiles.voided_preferred_addresses(_addresses(spark, tables_dir))


def address_locality_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing locality parts of active preferred addresses per country."""
    return profiles.address_locality_gaps(_addresses(spark, tables_dir))


def address_line_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active preferred addresses by which lines hold text."""
    return profiles.address_line_layout(_addresses(spark, tables_dir))


def over_long_master_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored address lines longer than a batch may carry."""
    return profiles.over_long_master_text(_addresses(spark, tables_dir), CFG.max_address_chars)


def implausible_birthdates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Living records with a missing, future or pre-1900 birthdate."""
    return profiles.implausible_birthdates(_persons(spark, tables_dir), CFG.run_date, CFG)


def identifier_format_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active treatment numbers stored with stray case or spaces."""
    return profiles.identifier_format_variants(_identifiers(spark, tables_dir), CFG)


def ambiguous_treatment_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active treatment numbers naming more than one patient."""
    return profiles.ambiguous_treatment_numbers(_identifiers(spark, tables_dir), CFG)


def identifiers_without_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active treatment numbers whose patient has no person row."""
    return profiles.identifiers_without_person(_identifiers(spark, tables_dir), _persons(spark, tables_dir), CFG)


def persons_without_treatment_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Living records without an active treatment number."""
    return profiles.persons_without_treatment_number(_persons(spark, tables_dir), _identifiers(spark, tables_dir), CFG)


def contact_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person with treatment number, current phone, address and birthdate."""
    return profiles.contact_snapshot(_persons(spark, tables_dir), _identifiers(spark, tables_dir),
                                     _attributes(spark, tables_dir), _addresses(spark, tables_dir), CFG)


def correction_lists_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose contact data needs mending; each clinic also gets them as a correction file."""
    lacking = sites.patients_to_correct(_persons(spark, tables_dir), _identifiers(spark, tables_dir),
                                        _attributes(spark, tables_dir), _addresses(spark, tables_dir), CFG)
    out = new_run_dir(spark, "correction_lists_per_site")
    stored = replace_table(lacking, out + "/patients")
    write_correction_files(stored, out + "/files")
    return stored


def reachable_patients_by_month(spark: SparkSession, tables_dir: str, first: str = "2016-01",
                                last: str = "2025-06") -> DataFrame:
    """Patients per clinic and month, and how many of them had a valid phone at its end."""
    return sites.reachable_by_month(_persons(spark, tables_dir), _identifiers(spark, tables_dir),
                                    _attributes(spark, tables_dir), first, last, CFG)


def approx_birth_year_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate birth-year quartiles per gender for living records."""
    return sketches.approx_birth_year_quantiles(_persons(spark, tables_dir))


def approx_distinct_phones_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active phones per country of the preferred address."""
    return sketches.approx_distinct_phones_by_country(_attributes(spark, tables_dir), _addresses(spark, tables_dir), CFG)


def linked_person_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons linked by a shared active phone or treatment number, grouped transitively."""
    return linkage.linked_person_groups(_attributes(spark, tables_dir), _identifiers(spark, tables_dir), CFG)


def near_duplicate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address texts that differ only by spelling, spacing or abbreviation."""
    return linkage.near_duplicate_addresses(_addresses(spark, tables_dir))


def possible_duplicate_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored candidate pairs of persons likely to be the same patient."""
    return linkage.possible_duplicate_persons(_persons(spark, tables_dir), _attributes(spark, tables_dir),
                                              _addresses(spark, tables_dir), _identifiers(spark, tables_dir), CFG)


# ------------------------------------------------------------------ uploads and form entries

def upload_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and data lines per upload day, with the largest file."""
    return uploads.upload_volume_by_day(_files(spark, tables_dir), _lines(spark, tables_dir))


def uploads_by_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload activity per user and day: files, data lines, accepted and rejected lines."""
    lines = _lines(spark, tables_dir)
    parsed = loader.parse_lines(lines, CFG)
    return uploads.uploads_by_user_day(_files(spark, tables_dir), lines, loader.accepted_rows(parsed),
                                       loader.rejected_rows(parsed))


def reject_reasons_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per file and reason."""
    return uploads.reject_reasons_per_file(loader.quarantine_upload_rejects(_lines(spark, tables_dir), CFG))


def busiest_art_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 treatment numbers named by the most accepted lines."""
    return uploads.busiest_art_ids(load_upload_lines(spark, tables_dir), 20)


def approx_frequent_art_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment numbers named by at least 0.5% of accepted lines."""
    return uploads.frequent_art_ids(load_upload_lines(spark, tables_dir), 0.005)


def batch_repeated_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients named by more than one line of the same file."""
    resolved = resolve.resolve_art_ids(load_upload_lines(spark, tables_dir), _identifiers(spark, tables_dir), CFG)
    return uploads.batch_repeated_patients(resolved)


def conflicting_batch_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients given different values for one field within one file."""
    resolved = resolve.resolve_art_ids(load_upload_lines(spark, tables_dir), _identifiers(spark, tables_dir), CFG)
    return uploads.conflicting_batch_updates(resolved)


def repeated_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files whose content repeats an earlier upload."""
    return uploads.repeated_upload_files(_files(spark, tables_dir), _lines(spark, tables_dir), CFG)


def manual_sync_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late form entries reach the server, per entry day."""
    return uploads.manual_sync_delay(read_table(spark, tables_dir, "manual_updates"))


# ------------------------------------------------------------------ form entries, sequences, streams

def apply_manual_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all form entries as one batch of literal rows; one status row per request."""
    from patchwell.plans.manual import apply_manual_updates as run_manual

    statuses, _ = run_manual(spark, read_table(spark, tables_dir, "manual_updates"),
                             read_masters(spark, tables_dir), CFG, out_dir=new_run_dir(spark, "apply_manual_updates"))
    return statuses


def apply_form_entries_as_literal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all form entries as one batch; old value, new value and outcome of each field they name."""
    from patchwell.plans.manual import report_manual_updates

    out = new_run_dir(spark, "apply_form_entries_as_literal_rows")
    report, summary = report_manual_updates(spark, read_table(spark, tables_dir, "manual_updates"),
                                            read_masters(spark, tables_dir), CFG, out)
    replace_table(summary, out + "/summary")
    return report


def _apply_backlog(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Apply the files not yet applied to these masters; the fixed folder of their results, and all staging rows.

    The folder belongs to the master tables as they are: files that are added later are applied on what is
    there, while changed masters start anew.
    """
    root = _place(spark, tables_dir, "uploads")
    return root, backlog.apply_backlog(spark, _lines(spark, tables_dir), _files(spark, tables_dir), read_masters(spark, tables_dir), root, CFG)


def activity_from_saved_runs(spark: SparkSession, tables_dir: str, start: str | None = "2025-01-01",
                             end: str | None = "2025-04-30") -> DataFrame:
    """Report a date range from the saved reports of all files, after applying only files that are new."""
    root, _ = _apply_backlog(spark, tables_dir)
    return activity_by_day(backlog.saved_reports(spark, root), start, end)


def apply_uploads_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every uploaded file in upload order, each on the masters left by the one before."""
    return _apply_backlog(spark, tables_dir)[1].select(
        "file_id", "line_no", "patient_id", "phone_status", "address_status", "birthdate_status", "old_birthdate")


def take_back_upload(spark: SparkSession, tables_dir: str, file_id: int | None = None,
                     at: str = "2025-07-02 00:00:00") -> DataFrame:
    """Undo one uploaded file (the earliest by default) after all were applied; one row for each change.

    The masters without the file are written as new snapshots beside the changes.
    """
    root, _ = _apply_backlog(spark, tables_dir)
    if file_id is None:
        file_id = file_plans.first_upload(_files(spark, tables_dir))
    masters = backlog.current_masters(spark, read_masters(spark, tables_dir), root)
    after, changes = backlog.take_back(masters, file_id if file_id is not None else -1, at, CFG)
    out = new_run_dir(spark, "take_back_upload")
    backlog.write_masters(after, out)
    return replace_table(changes, out + "/changes")


def merge_offline_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognise the people registered at outreach visits and add the others to the records, each once.

    One row for each registration; the new master tables are written beside them, named as those given.
    """
    registrations, masters = read_table(spark, tables_dir, "offline_registrations"), read_masters(spark, tables_dir)
    out = new_run_dir(spark, "merge_offline_registrations")
    found = replace_table(recognise(registrations, masters, CFG), out + "/links")
    registration_plans.write_tables(registration_plans.add_people(registrations, found, masters, CFG), out)
    return found


def stream_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the upload lines into accepted and rejected sinks, then read both."""
    from patchwell.streaming.upload_stream import stream_upload_lines as run_stream

    return run_stream(spark, stream_source(tables_dir, "upload_lines"), new_run_dir(spark, "stream_upload_lines"), CFG)


def manual_updates_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of distinct form requests per entry day and site."""
    from patchwell.streaming.manual_stream import requests_per_day, start_requests_per_day

    query, table = start_requests_per_day(spark, stream_source(tables_dir, "manual_updates"),
                                          new_run_dir(spark, "manual_updates_per_day"))
    query.awaitTermination()
    return requests_per_day(spark, table)


def stream_manual_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply form entries to the masters as a stream, each against the state left by earlier ones."""
    from patchwell.streaming.master_stream import applied_requests, start_applying

    root = new_run_dir(spark, "stream_manual_updates")
    start_applying(spark, stream_source(tables_dir, "manual_updates"), read_masters(spark, tables_dir), root, CFG).awaitTermination()
    return applied_requests(spark, root)
