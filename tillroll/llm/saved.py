"""Intermediate results that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """`df`, computed now and kept in the shared checkpoint folder.

    A later read, or a retry after an executor is lost, sees the same rows in
    the same partitions and repeats none of the work that made them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
