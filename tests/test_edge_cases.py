"""Edge cases of tables and settings: older run tables, a missing default site, extra columns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.plans.run import run_batch
from patchwell.sources import sinks
from tests.test_run import CFG, _batch, _masters


def test_older_staging_table_gains_the_missing_column(spark):
    root = tempfile.mkdtemp(prefix="older-")
    # A staging table from before ``old_birthdate`` existed (made-up row).
    spark.createDataFrame([(1, 2, "PX1")], "file_id long, line_no int, art_id string") \
        .write.parquet(os.path.join(root, "staging"))
    paths = sinks.ensure_run_tables(spark, root)
    table = sinks.read_run_table(spark, paths["staging"], sinks.STAGING_SCHEMA)
    row = table.first()
    assert table.columns == sinks.STAGING_SCHEMA.fieldNames() and row.old_birthdate is None
    assert row.art_id == "PX1"
    upgraded = sinks.add_missing_columns(spark.read.parquet(paths["staging"]), sinks.STAGING_SCHEMA)
    assert "old_birthdate" in upgraded.columns
    assert sinks.add_missing_columns(upgraded, sinks.STAGING_SCHEMA).columns == upgraded.columns
    assert spark.read.parquet(paths["quarantine"]).count() == 0


def test_missing_default_site_leaves_locality_null(spark):
    masters = _masters(spark)
    masters = masters.with_tables(facilities=masters.facilities.filter("location_id <> 53"))
    result = run_batch(_batch(spark), masters, CFG)
    new = {r.person_id: r for r in result.masters.addresses.filter(F.col("person_address_id").isNull()).collect()
           if r.person_id == 1}
    assert new[1].address2 == "New Road 1" and new[1].city_village is None and new[1].country is None


def test_extra_master_columns_pass_through(spark):
    masters = _masters(spark)
    attrs = masters.attributes.withColumn("source_system", F.lit("clinic-a"))
    result = run_batch(_batch(spark), masters.with_tables(attributes=attrs), RunConfig(run_ts="2025-06-15 12:00:00"))
    after = result.masters.attributes
    assert "source_system" in after.columns
    assert after.filter(F.col("person_attribute_id").isNotNull()).filter(
        F.col("source_system") != "clinic-a").count() == 0
    appended = after.filter(F.col("person_attribute_id").isNull())
    assert appended.count() == 3 and appended.filter(F.col("source_system").isNotNull()).count() == 0
    assert appended.first().date_created == dt.datetime(2025, 6, 15, 12, 0)


def test_empty_second_line_hides_the_first(spark):
    from tests.test_run import ADDR

    masters = _masters(spark)
    # Made-up person 1 gets an address whose street sits in address1 while address2 is empty.
    addrs = spark.createDataFrame(
        [(10, 1, 1, "Old Road 1", "", "Home City", "Home State", "Home Land", None, 7,
          dt.datetime(2020, 1, 1), None, None, 0, None, None, "addr-1")], ADDR)
    lines = _batch(spark).filter("line_no = 2").withColumn("new_address", F.lit("Old Road 1")) \
        .withColumn("new_phone", F.lit(None).cast("string")).withColumn("new_birthdate", F.lit(None).cast("date"))
    result = run_batch(lines, masters.with_tables(addresses=addrs), CFG)
    assert result.staging.first().address_status == "updated successfully"
    report = result.detail.filter("update_type = 'Address'").first()
    assert report.old_value == "" and report.new_value == "Old Road 1"
