"""Run tables and snapshots, written as Parquet folders.

Inputs are never modified: each run writes new snapshots of the tables it changes into its own
folder, so a failed run leaves everything it read untouched and is simply run again.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAGING_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("art_id", T.StringType()),
    T.StructField("new_phone", T.StringType()),
    T.StructField("new_address", T.StringType()),
    T.StructField("new_birthdate", T.DateType()),
    T.StructField("old_birthdate", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("phone_status", T.StringType()),
    T.StructField("address_status", T.StringType()),
    T.StructField("birthdate_status", T.StringType()),
    T.StructField("date_created", T.TimestampNTZType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("update_type", T.StringType()),
    T.StructField("art_id", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_processed", T.TimestampNTZType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("art_id", T.StringType()),
    T.StructField("new_phone", T.StringType()),
    T.StructField("new_address", T.StringType()),
    T.StructField("new_birthdate", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

RUN_TABLES = {"staging": STAGING_SCHEMA, "report": REPORT_SCHEMA, "quarantine": QUARANTINE_SCHEMA}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_run_tables(spark: SparkSession, run_root: str, tables: dict = RUN_TABLES) -> dict[str, str]:
    """Create empty staging, report and quarantine tables under ``run_root`` when absent."""
    paths = {name: os.path.join(run_root, name) for name in tables}
    missing = [name for name, path in paths.items() if not path_exists(spark, path)]

    def create(name: str) -> None:
        spark.createDataFrame([], tables[name]).write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, len(missing))) as pool:
        list(pool.map(create, missing))
    return paths


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each column of ``schema`` that ``df`` lacks as a typed NULL; existing columns stay."""
    present = set(df.columns)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in present}
    return df.withColumns(missing) if missing else df


def read_run_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored run table with the current schema; columns an older table lacks come back NULL."""
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a run table's rows with ``df`` and return the rows as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot of a master table and read it back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_correction_files(rows: DataFrame, path: str) -> None:
    """Write one correction file per ``location_id`` of ``rows``, in the layout the loader reads.

    Each file has the header and a line per ``art_id`` with its three values left empty. A site's
    lines stream through one task, as they make up one file. ``path`` must not exist yet.
    """
    art_id = F.when(F.col("art_id").rlike('[,"]'), F.concat(F.lit('"'), F.replace("art_id", F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(F.col("art_id"))
    lines = rows.select("location_id", F.concat(art_id, F.lit(",,,")).alias("line"), F.lit(1).alias("place"))
    heads = rows.select("location_id").distinct().select(
        "location_id", F.lit("art_id,new_phone,new_address,new_birthdate").alias("line"), F.lit(0).alias("place"))
    lines.unionByName(heads).repartition("location_id").sortWithinPartitions("location_id", "place", "line") \
        .select("location_id", "line").write.partitionBy("location_id").text(path)


def published(spark: SparkSession, root: str) -> list[str]:
    """The result folders under ``root`` that count, from the first to the current one."""
    path = os.path.join(root, "published")
    if not path_exists(spark, path):
        return []
    return [r["folder"] for r in spark.read.schema("place int, folder string").parquet(path).orderBy("place").collect()]


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder`` the current result under ``root``.

    Written last, this one row switches readers from the old result to the new one at once.
    """
    spark.createDataFrame([(len(published(spark, root)), folder)], "place int, folder string").coalesce(1) \
        .write.mode("append").parquet(os.path.join(root, "published"))
