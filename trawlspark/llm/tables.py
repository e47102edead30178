"""Intermediate tables and Python workers of the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from trawlspark.session import shared_dir, ship_package


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the files, so a lost executor loses nothing of it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema) -> DataFrame:
    """``df`` through a function of Arrow batches, with this package known to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
