"""The batch job: clean and export, then reports, models and result tables.

Cleaned tables are written once and read back, so every later step starts
from stored Parquet: lineage stays short, a lost executor recomputes from the
stored cleaned tables rather than from the raw exports, and the result
tables are what the dashboards reload.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import AnalysisConfig
from marketlens.operators import cleaning, quality
from marketlens.operators.cleaning import CALENDAR_COLUMNS
from marketlens.plans import customers, models, reports
from marketlens.plans.prepared import ORDER_FACT_COLUMNS, Prepared
from marketlens.session import run_folder
from marketlens.sources.files import read_csv_table, write_buckets, write_table

CLEANED_TABLES = ("cleaned_orders", "cleaned_customers", "cleaned_payments", "cleaned_order_items")
# Up to so many hashes of repeated order lines are sent to every task (8 bytes each).
MOST_COPIED_LINES = 1_000_000


def clean_and_export(prepared: Prepared, out_dir: str, fmt: str = "parquet") -> dict:
    """Write the four cleaned tables and the order quarantine below ``out_dir``.

    A rerun overwrites all of them. Returns table name to path.
    """
    def store(df: DataFrame, name: str) -> str:
        write_table(df, path := f"{out_dir.rstrip('/')}/{name}", fmt)
        return path

    return export_tables(prepared, store)


def export_tables(prepared: Prepared, store: Callable, **planned: DataFrame) -> dict:
    """Call ``store(table, name)`` for the four cleaned tables and the order quarantine; returns name to result.

    The exports are reduced to current orders once, for the cleaned and the rejected ones.
    ``planned`` replaces tables by the same rows in a plan that suits ``store`` better.
    """
    tables = {
        "cleaned_orders": prepared.cleaned_orders,
        "rejected_orders": prepared.rejected_orders,
        "cleaned_customers": prepared.buyer_rows,
        "cleaned_payments": prepared.cleaned_payments,
        "cleaned_order_items": prepared.order_lines,
        **planned,
    }
    prepared.current_orders.persist()
    try:
        return {name: store(df, name) for name, df in tables.items()}
    finally:
        prepared.current_orders.unpersist()


def exchange_as_csv(prepared: Prepared, out_dir: str) -> dict:
    """Write the cleaned tables as CSV files below ``out_dir`` and read them back.

    Returns table name to the rows that fit their table. Records that do not fit go
    to ``out_dir/quarantine/<table>`` as they stand. A rerun overwrites everything.
    """
    out = out_dir.rstrip("/")
    paths = clean_and_export(prepared, out, "csv")
    schemas = {
        "cleaned_orders": prepared.cleaned_orders.schema,
        "cleaned_customers": prepared.buyer_rows.schema,
        "cleaned_payments": prepared.cleaned_payments.schema,
        "cleaned_order_items": prepared.order_lines.schema,
    }
    return {name: read_exchanged(prepared.spark, paths[name], schema, f"{out}/quarantine/{name}")
            for name, schema in schemas.items()}


def read_exchanged(spark: SparkSession, path: str, schema: T.StructType, quarantine: str) -> DataFrame:
    """The rows of a table's CSV files that fit ``schema``; the other records are stored in ``quarantine``."""
    rows = read_csv_table(spark, path, schema, bad_records="record")
    write_table(rows.where("record IS NOT NULL"), quarantine)
    return rows.where("record IS NULL").drop("record")


def write_quarantine(prepared: Prepared, out_dir: str) -> dict:
    """Write the offending rows of each referential check to ``out_dir/<check>``.

    All six checks read the current orders, which are therefore stored first, in
    ``out_dir/current_orders``.
    """
    out = out_dir.rstrip("/")
    write_table(prepared.current_orders, f"{out}/current_orders")
    offenders = quality.integrity_offenders(
        prepared.raw.buyers, prepared.spark.read.parquet(f"{out}/current_orders"),
        prepared.raw.order_payments.dropDuplicates(), prepared.raw.order_lines.dropDuplicates(),
    )
    paths = {name: f"{out}/{name}" for name in offenders}
    for name, df in offenders.items():
        write_table(df, paths[name])
    return paths


def export_for_reports(prepared: Prepared, store: Callable) -> dict:
    """:func:`export_tables` for a ``store`` that keeps payments in buckets by order, with fewer shuffles.

    Payments are dealt out by order before identical ones are dropped, so that one
    shuffle serves both. Of the order lines only those with copies are shuffled,
    unless there are very many.
    """
    buckets = int(prepared.spark.conf.get("spark.sql.shuffle.partitions"))
    planned = {"cleaned_payments": cleaning.clean_payments(prepared.raw.order_payments.repartition(buckets, "order_id"))}
    copied = cleaning.copied_rows(prepared.raw.order_lines).persist()
    try:
        if copied.count() <= MOST_COPIED_LINES:
            planned["cleaned_order_items"] = cleaning.distinct_rows(prepared.raw.order_lines, copied)
        return export_tables(prepared, store, **planned)
    finally:
        copied.unpersist()


def bucketed(df: DataFrame, key: str, path: str | None = None, grouped: bool = False) -> DataFrame:
    """Store ``df`` in buckets by ``key``, so that the reports joining it need not shuffle it each time.

    ``grouped`` says that ``df`` is grouped or joined by ``key`` and therefore dealt out by it
    already. Without a ``path`` it is a working copy.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_buckets(df if grouped else df.repartition(buckets, key), path or run_folder(df.sparkSession, "bucketed"),
                         key, buckets, mode="overwrite" if path else "error")


def full_batch_run(spark: SparkSession, prepared: Prepared, out_dir: str) -> DataFrame:
    """Clean, export, run every report, fit every model and write every result table.

    Returns a manifest: one row per written table with its row count.
    """
    counts = [(name, df.count()) for name, df in store_results(spark, prepared, out_dir).items()]
    return spark.createDataFrame(counts, "table_name string, rows long")


def store_results(spark: SparkSession, prepared: Prepared, out_dir: str) -> dict:
    """The work of :func:`full_batch_run`; returns every written table by name, as stored."""
    out = out_dir.rstrip("/")
    config = prepared.config
    keys = {"cleaned_orders": "order_id", "cleaned_payments": "order_id", "cleaned_customers": "customer_id"}

    def store(df: DataFrame, name: str) -> DataFrame:
        if name in keys:
            return bucketed(df, keys[name], f"{out}/{name}", grouped=True)
        write_table(df, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    stored = export_for_reports(prepared, store)
    o = stored["cleaned_orders"].select(*ORDER_FACT_COLUMNS, *CALENDAR_COLUMNS).drop("exported_at")
    p, b, li = (stored[name] for name in ("cleaned_payments", "cleaned_customers", "cleaned_order_items"))

    features = bucketed(customers.account_features(b, o, p, customers.PLACE_COLUMNS, li), "customer_id",
                        f"{out}/customer_features", grouped=True)
    trends = reports.state_monthly_sales(o, p, b)
    write_table(trends, f"{out}/sales_trends")
    trends = spark.read.parquet(f"{out}/sales_trends")

    results = {
        "customers_by_state": reports.customers_by_state(b),
        "customers_by_city": reports.customers_by_city(b),
        "spend_by_city": reports.spend_by_city(o, p, b, accounts=features),
        "spend_by_state": reports.spend_by_state(o, p, b, accounts=features),
        "payment_mix": reports.payment_mix(p),
        "orders_by_weekday": reports.orders_by_weekday(o, p),
        "sales_by_weekday": reports.sales_by_weekday(o, p),
        "orders_by_hour": reports.orders_by_hour(o, p),
        "sales_by_hour": reports.sales_by_hour(o, p),
        "orders_by_status": reports.orders_by_status(o),
        "top_products_by_price": reports.top_products_by_price(li),
        "monthly_order_trend": reports.monthly_order_trend(o),
        "region_analysis": reports.region_per_capita(o, li, b, prepared.population, features),
        "rfm_analysis": customers.rfm_analysis(features, config).select(*customers.RFM_COLUMNS),
    }
    for name, df in results.items():
        write_table(df, f"{out}/{name}")

    clusters = models.user_segmentation(features, config)
    write_table(clusters, f"{out}/user_clusters")
    split = models.customer_holdout_split(b, config)
    predictions = models.purchase_prediction(features, split, config)
    label = f"purchased_{config.target_year}"
    write_table(predictions.drop("is_test"), f"{out}/purchase_predictions")
    write_table(
        models.classification_report(predictions.where(F.col("is_test")), label),
        f"{out}/classification_report",
    )
    month_split = models.state_month_holdout_split(trends, config)
    write_table(models.sales_trend_prediction(trends, month_split), f"{out}/trend_fits")

    names = [*CLEANED_TABLES, "rejected_orders", "customer_features", "sales_trends", *results,
             "user_clusters", "purchase_predictions", "classification_report", "trend_fits"]
    stored |= {"customer_features": features, "sales_trends": trends}
    return {name: stored[name] if name in stored else spark.read.parquet(f"{out}/{name}") for name in names}

