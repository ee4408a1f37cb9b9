"""Correction files read straight from storage, and literal rows typed in by a user.

Files are read as text, so the same line parser serves stored upload lines and raw files. Line
numbers are assigned without collecting or sorting a whole file in one task: rows are counted per
file split, split offsets are accumulated over that small per-split table, and each row adds its
position inside its split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchwell.config import REJECT_INVALID_DATE, RunConfig
from patchwell.functions.dates import strict_date
from patchwell.operators.joins import fits, lookup_join
from patchwell.sources.upload_lines import BATCH_FIELDS


def read_correction_files(spark: SparkSession, path: str, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Lines of one or more CSV files as ``(file_id, file_name, line_no, line)``, numbered from 1.

    Both LF and CRLF endings are accepted. ``file_id`` is a 64-bit hash of the path, so a file
    keeps its id on every run.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first_pos")
    )
    file_order = Window.partitionBy("file_name").orderBy("_block")
    blocks = blocks.select(
        "file_name", "_block", "_first_pos",
        (F.sum("_rows").over(file_order) - F.col("_rows")).alias("_offset"),
        F.xxhash64("file_name").alias("file_id"),
    )
    # one row per file split: bounded by the input size over the split size, and checked
    numbered = lookup_join(raw, blocks, ["file_name", "_block"], "inner", fits(blocks, cfg.broadcast_max_rows))
    return numbered.select(
        "file_id",
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("int").alias("line_no"),
        "line",
    )


INLINE_SCHEMA = T.StructType([T.StructField("line_no", T.IntegerType())]
                             + [T.StructField(f"_raw_{c}", T.StringType()) for c in BATCH_FIELDS])


def load_inline_rows(spark: SparkSession, rows: list[dict], start_line: int = 2) -> DataFrame:
    """Literal correction rows: ``art_id`` plus any subset of the fields; omitted fields are NULL.

    The rows are small by nature (typed in by a person), so they are built on the driver. The result
    is split like parsed lines: ``accepted_rows`` gives the batch, ``rejected_rows`` the rows whose
    birthdate is neither empty nor ``yyyy-M-d`` text naming a real day.
    """
    data = [(i + start_line, *[None if r.get(c) is None else str(r[c]) for c in BATCH_FIELDS])
            for i, r in enumerate(rows)]
    text = F.col("_raw_new_birthdate")
    return spark.createDataFrame(data, INLINE_SCHEMA).select(
        F.lit(0).cast("long").alias("file_id"), "*",
        F.when((text != "") & strict_date(text).isNull(), F.lit(REJECT_INVALID_DATE)).alias("reject_reason"))
