"""Data-quality checks over the raw exports: orphans, duplicates and status paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Key columns of each raw table.
TABLE_KEYS = {
    "buyers": ("customer_id",),
    "purchase_orders": ("order_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_lines": ("order_id", "order_item_id"),
}

INTEGRITY_CHECKS = (
    "orders_without_buyer",
    "payments_without_order",
    "lines_without_order",
    "buyers_without_order",
    "orders_without_payment",
    "orders_without_line",
)


def integrity_offenders(
    buyers: DataFrame, orders: DataFrame, payments: DataFrame, lines: DataFrame
) -> dict:
    """The offending rows (or keys) of each referential check, as anti-joins.

    ``orders`` are the current orders, as a stored table; payments and lines are
    distinct rows. Orders meet the buyer rows as stored, repeated ones included:
    Spark can then split the task of an account that holds many orders. Keys that
    repeat without bound on the right of a join are reduced first.
    """
    buyer_ids = buyers.select("customer_id")
    order_ids = orders.select("order_id")
    ordering_ids = orders.select("customer_id").distinct()
    paid_ids = payments.select("order_id").distinct()
    lined_ids = lines.select("order_id").distinct()
    return {
        "orders_without_buyer": orders.join(buyer_ids, "customer_id", "left_anti"),
        "payments_without_order": payments.join(order_ids, "order_id", "left_anti"),
        "lines_without_order": lines.join(order_ids, "order_id", "left_anti"),
        "buyers_without_order": buyer_ids.distinct().join(ordering_ids, "customer_id", "left_anti"),
        "orders_without_payment": orders.join(paid_ids, "order_id", "left_anti"),
        "orders_without_line": orders.join(lined_ids, "order_id", "left_anti"),
    }


def referential_integrity_check(offenders: dict) -> DataFrame:
    """One row per check, all six always present, with the offending row count."""
    counts = [
        offenders[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check_name"), "rows")
        for name in INTEGRITY_CHECKS
    ]
    return reduce(DataFrame.unionByName, counts)


def export_duplicates(df: DataFrame, table_name: str, keys) -> DataFrame:
    """Rows, distinct rows, distinct keys and keys with conflicting rows of one table.

    Distinct rows treat nulls as equal and NaN as equal to NaN. Both counts
    are aggregations with map-side partial steps.
    """
    distinct_rows = df.dropDuplicates()
    per_key = distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
    key_stats = per_key.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("versions") >= 2, True)).alias("conflicting_keys"),
        F.sum("versions").alias("distinct_rows"),
    )
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        total.select(F.col("rows"), *[F.lit(None).cast("bigint").alias(c)
                                       for c in ("distinct_rows", "distinct_keys", "conflicting_keys")]),
        key_stats.select(F.lit(None).cast("bigint").alias("rows"), "distinct_rows", "distinct_keys", "conflicting_keys"),
    ]
    folded = parts[0].unionByName(parts[1]).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "distinct_rows", "distinct_keys", "conflicting_keys")]
    )
    return folded.select(F.lit(table_name).alias("table_name"), "*")


def export_duplicates_report(tables: dict) -> DataFrame:
    """:func:`export_duplicates` for every raw table in ``tables`` (name to DataFrame)."""
    parts = [export_duplicates(df, name, TABLE_KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def order_status_transitions(purchase_orders: DataFrame) -> DataFrame:
    """How orders move between statuses from one export to the next.

    Each order's distinct export rows are ordered by export time; consecutive
    rows with different status (null a value of its own) form one transition.
    The window holds one order's exports - a handful of rows - so it stays
    small however many orders there are.
    """
    exports = purchase_orders.select("order_id", "exported_at", "order_status").dropDuplicates()
    w = Window.partitionBy("order_id").orderBy("exported_at")
    steps = exports.withColumn("from_status", F.lag("order_status").over(w)).withColumn(
        "__first", F.row_number().over(w) == 1
    )
    moves = steps.where(~F.col("__first") & ~F.col("from_status").eqNullSafe(F.col("order_status")))
    return (
        moves.groupBy("from_status", F.col("order_status").alias("to_status"))
        .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("transitions"))
        .orderBy(
            F.col("transitions").desc(),
            F.col("from_status").asc_nulls_last(),
            F.col("to_status").asc_nulls_last(),
        )
    )


# Texts that count as a missing value, as common data-frame readers take them.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
MEASURES = ("payment_installments", "payment_value", "price", "freight_value")


def raw_data_profile(tables: dict) -> DataFrame:
    """Rows, missing and distinct values of every column, and outliers of the measures.

    ``tables`` maps names to raw tables. Each is reduced to how often every value
    occurs before anything else happens. Quartiles are values of the column;
    finding them holds the different amounts of one measure in one task, which
    are bounded by the range of prices in cents.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame(
        [(name, column) for name, df in tables.items() for column in df.columns], "table_name string, column_name string"
    )
    texts = []
    for name, df in tables.items():
        # Adding 0 turns a negative zero into the usual one.
        plain = [(F.col(c) + 0 if kind == "double" else F.col(c)).cast("string").alias(c) for c, kind in df.dtypes]
        texts.append(df.select(plain).unpivot([], df.columns, "column_name", "value").withColumn("table_name", F.lit(name)))
    key = ["table_name", "column_name"]
    missing = F.col("value").isNull() | F.col("value").isin(*MISSING_TEXTS)
    counts = reduce(DataFrame.unionByName, texts).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    summary = counts.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n"))).alias("missing"), F.count_if(~missing).alias("distinct_values")
    )
    amounts = counts.where(F.col("column_name").isin(*MEASURES) & ~missing).withColumn(
        "amount", F.col("value").cast("double").cast("decimal(38,10)")
    )
    upto = Window.partitionBy(*key).orderBy("amount")
    quartiles = (
        amounts.withColumn("upto", F.sum("n").over(upto)).withColumn("all", F.sum("n").over(Window.partitionBy(*key)))
        .groupBy(*key)
        .agg(
            F.min(F.when(F.col("upto") * 4 >= F.col("all"), F.col("amount"))).alias("lower"),
            F.min(F.when(F.col("upto") * 4 >= F.col("all") * 3, F.col("amount"))).alias("upper"),
        )
        .withColumn("reach", (F.col("upper") - F.col("lower")) * F.lit("1.5").cast("decimal(2,1)"))
    )
    outside = (F.col("amount") < F.col("lower") - F.col("reach")) | (F.col("amount") > F.col("upper") + F.col("reach"))
    outliers = amounts.join(quartiles, key).groupBy(*key, "lower", "upper").agg(
        F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outliers")
    )
    is_measure = F.col("column_name").isin(*MEASURES)
    return columns.join(summary, key, "left").join(outliers, key, "left").select(
        *key,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "missing", "distinct_values")],
        F.col("lower").cast("double").alias("lower_quartile"),
        F.col("upper").cast("double").alias("upper_quartile"),
        F.when(is_measure, F.coalesce("outliers", F.lit(0)).cast("long")).alias("outliers"),
    )
