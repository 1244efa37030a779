"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakecraft.session import shared_dir


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later readers survive the loss of any executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
