"""Streaming jobs over order exports.

Order exports arrive as files. The stream appends them as they are to a Parquet
table, and each run ends by writing the current orders: the latest export of
every order, as raw text. The cleaned orders, the quarantine and the activity of
each account are derived from those when read, by the same rules as in the batch
jobs, so an order whose newer export fails cleaning or names another account is
right everywhere at once.

Stream progress lives in the query's checkpoint folder; Spark's file sink takes a
batch that is replayed after a stop only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.functions.scalar import month_label, parse_timestamp
from marketlens.operators import cleaning
from marketlens.operators.cleaning import filter_time_range
from marketlens.operators.relational import count_distinct_by
from marketlens.sources.files import write_table
from marketlens.streaming.tables import read_written, state_partitions, stream_source


class OrderTables:
    """The exports and current orders below one folder, and the tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str, config: AnalysisConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.config = config

    def exports(self) -> DataFrame:
        """Every export taken in so far."""
        return read_written(self.spark, f"{self.folder}/exports", schemas.PURCHASE_ORDERS)

    def refresh(self) -> None:
        """Write the current orders anew from all exports."""
        write_table(cleaning.current_orders(self.exports()), f"{self.folder}/current_orders")

    def current_orders(self) -> DataFrame:
        return read_written(self.spark, f"{self.folder}/current_orders", schemas.PURCHASE_ORDERS)

    def cleaned_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.current_orders(), self.config)

    def quarantine(self) -> DataFrame:
        return cleaning.rejected_orders(self.current_orders(), self.config)

    def account_activity(self) -> DataFrame:
        """Cleaned orders and latest purchase time per account."""
        return self.cleaned_orders().groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("orders"), F.max("order_purchase_timestamp").alias("last_purchase")
        )


def run_order_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> OrderTables:
    """Consume every available order export file, then stop; returns the tables.

    Run it again on the same folders after new files arrive, or after a stop,
    to continue where it left off.
    """
    tables = OrderTables(spark, folder, config)
    query = (
        stream_source(spark, source, schemas.PURCHASE_ORDERS, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", f"{tables.folder}/exports")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    tables.refresh()
    return tables


# --- running counts kept by Spark's own streaming state ------------------------------


def _counting_orders(stream: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Export rows whose purchase text is valid and inside the configured range."""
    timed = stream.withColumn("purchase_ts", parse_timestamp("order_purchase_timestamp"))
    return filter_time_range(timed, "purchase_ts", config.start, config.end)


def _overwrite_sink(path: str):
    def write(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def run_monthly_order_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Distinct orders per purchase month over all counting export rows.

    Spark's streaming de-duplication keeps each (month, order) once across
    batches and restarts; the month counts are then a running aggregate, and
    each batch overwrites the small result table with the complete counts.
    """
    stream = _counting_orders(stream_source(spark, source, schemas.PURCHASE_ORDERS, max_files_per_trigger), config)
    counts = (
        stream.select(month_label("purchase_ts").alias("month"), "order_id")
        .dropDuplicates(["month", "order_id"])
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    with state_partitions(spark, partitions):
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(_overwrite_sink(out))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return spark.read.parquet(out).orderBy("month")


EPOCH = "1970-01-01 00:00:00"
MICROS_PER_DAY = 86_400_000_000


def _event_time(ts_ntz: str):
    """The wall-clock ``timestamp_ntz`` as an instant, read as UTC.

    Watermarks need a zoned timestamp; reading the wall clock as UTC keeps the
    lateness arithmetic and the day boundaries independent of the session's
    time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast(T.TimestampNTZType()), F.col(ts_ntz))
    return F.timestamp_micros(micros)


def _day_of(event_time):
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(event_time) / MICROS_PER_DAY).cast("int"))


def run_daily_orders_watermarked(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG, lateness: str = "3 days", max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Distinct orders per purchase day, each day appended once the watermark closes it.

    The watermark trails the latest purchase time seen by ``lateness``; rows
    older than it are dropped, on-time rows never are. Duplicates of an order
    within a day are dropped while the day is open. Each micro-batch writes
    the days it closed to its own folder, so a replayed batch overwrites its
    own output instead of adding to it.
    """
    stream = _counting_orders(stream_source(spark, source, schemas.PURCHASE_ORDERS, max_files_per_trigger), config)
    events = stream.withColumn("event_time", _event_time("purchase_ts")).withColumn("purchase_day", F.to_date("purchase_ts"))
    days = (
        events.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["order_id", "purchase_day"])
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select(_day_of(F.col("window.start")).alias("purchase_day"), "order_count")
    )

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")

    with state_partitions(spark, partitions):
        query = (
            days.writeStream.outputMode("append")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return closed_days(spark, out)


def closed_days(spark: SparkSession, out: str) -> DataFrame:
    """The days the watermarked stream has closed so far (none before its first batch)."""
    closed = read_written(spark, f"{out}/closed", "purchase_day date, order_count bigint, batch int")
    return closed.select("purchase_day", "order_count")


def flush_open_days(spark: SparkSession, closed: DataFrame, all_rows: DataFrame,
                    config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """At end of input, count the days the watermark has not closed yet.

    Those days are counted over all their rows - an upper bound the allowed
    error admits - and added to the closed days.
    """
    rows = _counting_orders(all_rows, config).withColumn("purchase_day", F.to_date("purchase_ts"))
    still_open = rows.join(closed.select("purchase_day"), "purchase_day", "left_anti")
    open_days = count_distinct_by(still_open, "purchase_day", "order_id", "order_count")
    return closed.unionByName(open_days).orderBy("purchase_day")
