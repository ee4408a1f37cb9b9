"""Master tables of the records system and the batch tables beside them."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stream_source(tables_dir: str, name: str) -> str:
    """Where a stream finds one table of the folder, be it one Parquet file or a folder of them.

    A stream takes a single file only by a pattern, so the path is written as one that fits just this table.
    """
    return os.path.join(tables_dir, f"{name}.parque[t]")


@dataclass(frozen=True)
class Masters:
    """The master tables a run reads. A run never changes them; it returns new ones."""

    identifiers: DataFrame
    persons: DataFrame
    attributes: DataFrame
    addresses: DataFrame
    facilities: DataFrame | None = None

    def with_tables(self, **changes) -> "Masters":
        return replace(self, **changes)


def read_masters(spark: SparkSession, tables_dir: str, with_facilities: bool = True) -> Masters:
    return Masters(
        identifiers=read_table(spark, tables_dir, "patient_identifier"),
        persons=read_table(spark, tables_dir, "person"),
        attributes=read_table(spark, tables_dir, "person_attribute"),
        addresses=read_table(spark, tables_dir, "person_address"),
        facilities=read_table(spark, tables_dir, "facility") if with_facilities else None,
    )


def masters_state(spark: SparkSession, tables_dir: str) -> str:
    """A short name for the master tables as they are now: their place, sizes and times of change."""
    jvm, parts = spark.sparkContext._jvm, [tables_dir]
    for name in ("patient_identifier", "person", "person_attribute", "person_address", "facility"):
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(tables_dir, f"{name}.parquet"))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        parts.append(f"{fs.getContentSummary(path).getLength()}@{fs.getFileStatus(path).getModificationTime()}")
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:12]
