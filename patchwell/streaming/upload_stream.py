"""Parse correction-file lines continuously, splitting accepted rows from rejects.

Parsing a line needs nothing but the line, so the stream is stateless: each micro-batch is the
same projection as the batch loader. Accepted rows and rejects go to two Parquet sinks, each
with its own checkpoint; the file sink's commit log makes every line land exactly once even
when a query is stopped and restarted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchwell.config import RunConfig
from patchwell.sources.upload_lines import accepted_rows, parse_lines, rejected_rows

LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def start_upload_line_streams(spark: SparkSession, source: str, out_dir: str,
                              cfg: RunConfig = RunConfig(), available_now: bool = True,
                              max_files_per_trigger: int | None = None, file_glob: str | None = None):
    """Start the two sink queries over Parquet files of ``(file_id, line_no, line)`` rows in the
    folder ``source`` (only files matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parse_lines(reader.parquet(source), cfg)
    queries = []
    for name, rows in (("accepted", accepted_rows(parsed)), ("rejects", rejected_rows(parsed))):
        writer = (
            rows.writeStream.format("parquet")
            .option("path", os.path.join(out_dir, name))
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries


def streamed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both sinks as one table: accepted rows with NULL reason, rejects with NULL birthdate."""
    accepted = spark.read.parquet(os.path.join(out_dir, "accepted")).withColumn(
        "reject_reason", F.lit(None).cast("string"))
    rejects = spark.read.parquet(os.path.join(out_dir, "rejects")).withColumn(
        "new_birthdate", F.lit(None).cast("date"))
    return accepted.unionByName(rejects)


def stream_upload_lines(spark: SparkSession, source: str, out_dir: str, cfg: RunConfig = RunConfig(),
                        file_glob: str | None = None) -> DataFrame:
    """Process every line available now and return the combined result."""
    for q in start_upload_line_streams(spark, source, out_dir, cfg, file_glob=file_glob):
        q.awaitTermination()
    return streamed_lines(spark, out_dir)
