"""Where the corpus operators keep intermediate tables and binary files.

Everything goes below the session's shared checkpoint folder, so any executor
can read what another one wrote, and a lost executor takes no data with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_folder
from marketlens.sources.files import write_buckets


class Scratch:
    """Tables of one run, in a folder of their own. ``drop`` frees those no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)
        self._made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the written table; this also cuts its lineage."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_sorted(self, df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
        """Like ``store``, but in buckets by ``key``, each sorted by it."""
        stored = write_buckets(df, f"{self.folder}/{name}", key, buckets)
        self._made.add(name)
        return stored

    def drop(self, name: str) -> None:
        """Delete a table that this run stored."""
        if name in self._made:
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(name)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of ``uri`` and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A name no other task attempt uses, so that retries never write to one file."""
    return f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"


def likely_rows(df: DataFrame, wanted: DataFrame, key: str, bits: int = 24) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``wanted``, and a few others.

    Makes a join of wide rows with few keys cheap: most other rows go before the shuffle.
    Each key sets one of ``2 ** bits`` marks, so the table sent to all tasks has a bounded size.
    """
    place = F.xxhash64(key).bitwiseAND(F.lit((1 << bits) - 1))
    word, mark = F.shiftright(place, 6), F.expr(f"shiftleft(1L, CAST(xxhash64(`{key}`) & 63 AS INT))")
    marks = wanted.groupBy(word.alias("__word")).agg(F.bit_or(mark).alias("__marks"))
    return df.join(F.broadcast(marks), (word == F.col("__word")) & (F.col("__marks").bitwiseAND(mark) != 0)) \
        .drop("__word", "__marks")


def table_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batches(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int],
            limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``rows``, each ended once ``size`` of its rows adds up to ``limit`` bytes."""
    held, used = [], 0
    for row in rows:
        held.append(row)
        used += size(row) + 64
        if used >= limit:
            yield _batch(held, schema)
            held, used = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def pieces(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that Python holds few texts at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def large_pieces(batch: pa.RecordBatch, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of about ``size`` bytes, for work that gets cheaper the more texts it sees at once."""
    return pieces(batch, max(256, size * batch.num_rows // max(batch.nbytes, 1)))
