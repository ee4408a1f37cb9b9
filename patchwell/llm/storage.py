"""Cutting lineage in storage that survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patchwell.session import checkpoint_dir


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
