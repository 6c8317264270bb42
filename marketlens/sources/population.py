"""The state population dimension used by the per-capita reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas

# Populations of ten states as the first per-capita report used them
# (state code, residents), for reproducing its figures.
HISTORICAL_STATE_POPULATION = (
    ("SP", 46649132),
    ("RJ", 17463349),
    ("MG", 21168791),
    ("RS", 11377239),
    ("PR", 11433957),
    ("BA", 14985284),
    ("SC", 7338473),
    ("DF", 3055149),
    ("GO", 7206589),
    ("ES", 3974687),
)


def population_dimension(spark: SparkSession, rows=None, table: DataFrame | None = None) -> DataFrame:
    """A ``(state, population)`` table from a stored table or from given rows.

    A stored table wins; otherwise ``rows`` (default: the historical ten
    states). The result is small - one row per state - and deduplicated by
    state, keeping the largest population when a state repeats.
    """
    if table is not None:
        df = table.select(F.col("state").cast("string"), F.col("population").cast("bigint"))
    else:
        df = spark.createDataFrame(list(rows or HISTORICAL_STATE_POPULATION), schemas.STATE_POPULATION)
    return df.where(F.col("state").isNotNull()).groupBy("state").agg(F.max("population").alias("population"))
