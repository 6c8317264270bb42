"""Streaming jobs over payment rows: running payment mix and payment sales by state.

Payments are cleaned as they arrive and de-duplicated by Spark's streaming
state, so an exact copy arriving in a later micro-batch, or replayed after a
restart, is not counted again. The payment mix is a running aggregate (one
row per payment type) whose complete counts each batch overwrites. State
sales join each batch to a stored order-to-state table and keep per-batch sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.cleaning import clean_payments
from marketlens.operators.relational import share_of_total
from marketlens.schemas import MONEY_SUM
from marketlens.streaming.tables import read_written, state_partitions, stream_source


def _clean_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    payments = stream_source(spark, source, schemas.ORDER_PAYMENTS, max_files_per_trigger)
    return clean_payments(payments, distinct_rows=False).dropDuplicates()


def _run_complete(agg: DataFrame, out: str, checkpoint: str, partitions: int | None = None) -> None:
    spark = agg.sparkSession

    def write(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out)

    with state_partitions(spark, partitions):
        query = (
            agg.writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def run_payment_mix(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Cleaned payment rows per payment type, with each type's share of all rows."""
    counts = _clean_stream(spark, source, max_files_per_trigger).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    _run_complete(counts, out, checkpoint, partitions)
    return payment_mix_table(spark, out)


def payment_mix_table(spark: SparkSession, out: str) -> DataFrame:
    counts = spark.read.parquet(out)
    return counts.withColumn("pct", share_of_total("cnt")).orderBy(
        F.col("cnt").desc(), F.col("payment_type").asc_nulls_last()
    )


def order_places(cleaned_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Order id to buyer state for cleaned orders of known buyers: the static side of the join."""
    return cleaned_orders.select("order_id", "customer_id").join(
        buyers.select("customer_id", "customer_state"), "customer_id", "inner"
    ).select("order_id", "customer_state")


def run_state_sales(
    spark: SparkSession, source: str, places: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, partitions: int | None = None,
) -> DataFrame:
    """Running payment sales per buyer state.

    Cleaned payments are de-duplicated by the stream's state. Each micro-batch
    is joined to ``places`` (order id and state; store it first, as every batch
    reads it) and its sums per state go to a folder named by its batch id: a
    replayed batch overwrites its own sums instead of adding to them.
    The running result is the sum over all batches' sums (a few rows each).
    """
    payments = _clean_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.select("order_id", "payment_value").join(places, "order_id").groupBy("customer_state").agg(
            F.sum("payment_value").cast(MONEY_SUM).alias("gml_state")
        )
        sums.write.mode("overwrite").parquet(f"{out}/batches/batch={batch_id}")

    with state_partitions(spark, partitions):
        query = (
            payments.writeStream.outputMode("append")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return state_sales_table(spark, out)


def state_sales_table(spark: SparkSession, out: str) -> DataFrame:
    sums = read_written(spark, f"{out}/batches", "customer_state string, gml_state decimal(38,2), batch long")
    return (
        sums.groupBy("customer_state")
        .agg(F.sum("gml_state").cast(MONEY_SUM).alias("gml_state"))
        .orderBy(F.col("customer_state").asc_nulls_last())
    )
