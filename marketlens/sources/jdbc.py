"""Reading report inputs or results from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    **options,
) -> DataFrame:
    """Read a table, or the result of a query, from a JDBC database.

    Text starting with ``select`` is sent as a query (the database aggregates
    it); anything else is a table name. A table read can be split into
    ``num_partitions`` parallel range reads on a numeric or date column.
    Credentials go in ``options`` (``user``, ``password``) and are never stored
    by this library.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 8))
            )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
