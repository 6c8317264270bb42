"""Running SQL text over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, tables: dict, sql: str) -> DataFrame:
    """Register each DataFrame under its name as a temporary view and run ``sql``.

    Spark SQL and the DataFrame API compile to the same optimised plan, so a
    report may be written in whichever reads better.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
