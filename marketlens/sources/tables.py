"""Loading the marketplace's raw exports.

Each export is one Parquet table (file or folder) named after the table below
a root folder. Known columns are cast by name to their declared types; extra
columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check a raw table's required columns and cast known columns by name."""
    schemas.require_columns(df, schemas.REQUIRED_COLUMNS[name], name)
    declared = {f.name: f.dataType for f in schemas.RAW_TABLES[name].fields}
    casts = {
        c: F.col(c).cast(declared[c])
        for c, dtype in df.dtypes
        if c in declared and dtype != declared[c].simpleString()
    }
    return df.withColumns(casts) if casts else df


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below ``root`` and conform it."""
    return conform(spark.read.parquet(table_path(root, name)), name)


class RawTables:
    """The five raw tables, each opened only when first used.

    Built from a root folder (tables are read lazily, so a report touching
    one table reads one footer) or from given DataFrames.
    """

    NAMES = ("buyers", "purchase_orders", "order_payments", "order_lines", "state_population")

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise ValueError(f"unknown raw tables: {sorted(unknown)}")
        self._spark = spark
        self._root = root
        self._frames = dict(frames)

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._root is None:
                raise ValueError(f"raw table {name} was not given")
            self._frames[name] = load_table(self._spark, self._root, name)
        return self._frames[name]

    @property
    def buyers(self) -> DataFrame:
        return self._get("buyers")

    @property
    def purchase_orders(self) -> DataFrame:
        return self._get("purchase_orders")

    @property
    def order_payments(self) -> DataFrame:
        return self._get("order_payments")

    @property
    def order_lines(self) -> DataFrame:
        return self._get("order_lines")

    @property
    def state_population(self) -> DataFrame:
        return self._get("state_population")


def load_raw_tables(spark: SparkSession, root: str) -> RawTables:
    """The raw tables below ``root``; each is read when first used."""
    return RawTables(spark, root)
