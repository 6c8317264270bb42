"""Helpers to start streams and to read the tables that they write."""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.session import is_local_path, local_path


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that a stream or an earlier run writes; empty before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """A file stream over a Parquet table folder with a declared schema.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a stream source must be a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_local_path(path) and os.path.isfile(local_path(path)):
        folder, name = os.path.split(local_path(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a streaming query with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts (later restarts
    reuse the number stored in its checkpoint), and the query copies the
    session's settings when it starts, so the setting is changed only around
    ``start()``. Without a number the session's setting holds.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions or previous))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
