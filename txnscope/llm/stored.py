"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnscope.session import shared_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept where the loss of an executor cannot reach it."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()
