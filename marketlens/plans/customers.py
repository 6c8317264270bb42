"""Per-account features, RFM scoring and value segments.

The historical features count *joined rows*: an account's buyer row
left-joined to its cleaned orders and then to their cleaned payments. An order
with three payments counts 3, an unpaid order 1, an account without orders 0.
These figures are computed here from per-order and per-account aggregates, so
the joined row set (which fans out an account's orders by their payments) is
never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.functions.scalar import bin_score, days_since, month_label, rounded_mean, threshold_label
from marketlens.operators.cleaning import fill_missing
from marketlens.operators.relational import order_item_totals, order_payment_totals, share_of_total, value_counts
from marketlens.schemas import MONEY_SUM

PLACE_COLUMNS = ("customer_unique_id", "customer_city", "customer_state")


def account_features(
    buyers: DataFrame, orders: DataFrame, payments: DataFrame, keep=(), lines: DataFrame | None = None
) -> DataFrame:
    """One row per buyer row: ``order_count`` (joined rows), ``distinct_orders``,
    ``total_spent``, ``last_purchase`` and ``last_purchase_year``, plus the
    buyer columns named in ``keep``.

    With ``lines`` also ``paid_orders`` and ``sold_orders`` (orders with a payment,
    with a line) and ``item_sales``. Stored with the place columns, such rows serve
    the sales reports by place as ``accounts``, without another join.

    Plan: payments are reduced per order, joined to the orders (unique order
    ids on both sides), reduced per account with a partial aggregation, and
    only then joined to the buyer rows (unique account ids on both sides).
    """
    per_order = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        order_payment_totals(payments), "order_id", "left"
    )
    sales = {}
    if lines is not None:
        per_order = per_order.join(order_item_totals(lines), "order_id", "left")
        sales = {
            "paid_orders": F.count("payment_rows"), "sold_orders": F.count("item_rows"), "item_sales": F.sum("item_sales"),
        }
    per_account = per_order.groupBy("customer_id").agg(
        F.sum(F.greatest(F.coalesce(F.col("payment_rows"), F.lit(0)), F.lit(1))).alias("order_count"),
        F.count(F.lit(1)).alias("distinct_orders"),
        F.sum("paid").alias("paid"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        *[total.alias(name) for name, total in sales.items()],
    )
    joined = buyers.select("customer_id", *keep).join(per_account, "customer_id", "left")
    joined = fill_missing(joined, ["order_count", "distinct_orders", "paid"])
    return joined.select(
        "customer_id",
        *keep,
        F.col("order_count").cast(T.LongType()),
        F.col("distinct_orders").cast(T.LongType()),
        F.col("paid").cast(MONEY_SUM).alias("total_spent"),
        F.col("last_purchase"),
        F.coalesce(F.year("last_purchase"), F.lit(0)).cast(T.IntegerType()).alias("last_purchase_year"),
        *sales,
    )


def customer_features(buyers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per buyer row: joined order count, total paid, last purchase time and year."""
    return account_features(buyers, orders, payments).select(
        "customer_id", "order_count", "total_spent", "last_purchase", "last_purchase_year"
    )


def rfm_metrics(features: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, keep=()) -> DataFrame:
    """Recency (whole days to ``as_of``, rounded down), frequency and monetary value.

    Accounts without orders get recency 0, as if they had just bought; their
    last purchase date stays null. With ``config.distinct_orders`` frequency
    counts distinct orders instead of joined payment rows. Place columns and
    those named in ``keep`` pass through.
    """
    frequency = "distinct_orders" if config.distinct_orders else "order_count"
    extra = [c for c in features.columns if c in PLACE_COLUMNS]
    return features.select(
        "customer_id",
        *extra,
        *keep,
        F.col("last_purchase").alias("last_purchase_date"),
        F.col(frequency).cast(T.LongType()).alias("frequency"),
        F.col("total_spent").alias("monetary"),
        F.coalesce(days_since("last_purchase", config.as_of), F.lit(0)).cast(T.LongType()).alias("recency"),
    )


def rfm_scores(metrics: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bin recency, frequency and monetary value into scores 0-5 and add them up.

    Bins include their lower edge only; values outside every bin score 0. As
    historically computed, recent buyers get *low* recency scores; with
    ``config.recent_is_best`` a score s in 1-5 becomes 6 - s, and an account
    without orders scores 0.
    """
    r = bin_score("recency", config.recency_edges)
    if config.recent_is_best:
        r = (
            F.when(F.col("last_purchase_date").isNull(), F.lit(0))
            .when(r > 0, F.lit(6) - r)
            .otherwise(F.lit(0))
            .cast(T.IntegerType())
        )
    scored = metrics.withColumns({
        "r_score": r,
        "f_score": bin_score("frequency", config.frequency_edges),
        "m_score": bin_score("monetary", config.monetary_edges),
    })
    return scored.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast(T.IntegerType())
    )


def rfm_analysis(features: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, keep=()) -> DataFrame:
    """Metrics, scores and value segment per account, in one projection."""
    scored = rfm_scores(rfm_metrics(features, config, keep), config)
    return scored.withColumn(
        "customer_segment", threshold_label("rfm_score", config.segment_thresholds, config.default_segment)
    )


RFM_COLUMNS = (
    "customer_id", "last_purchase_date", "frequency", "monetary", "recency",
    "r_score", "f_score", "m_score", "rfm_score", "customer_segment",
)


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Per segment: accounts and mean recency, frequency and monetary, 2 decimals half up.

    Means are rounded exactly from their integer or cent sums.
    """
    return (
        rfm.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            rounded_mean(F.sum("recency"), F.count(F.lit(1))).alias("avg_recency"),
            rounded_mean(F.sum("frequency"), F.count(F.lit(1))).alias("avg_frequency"),
            rounded_mean(F.sum("monetary"), F.count(F.lit(1))).alias("avg_monetary"),
        )
        .orderBy(F.col("customers").desc(), F.col("customer_segment").asc())
    )


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Accounts per segment, largest first."""
    return value_counts(rfm, "customer_segment", "customers")


def segment_by_state(rfm_with_place: DataFrame) -> DataFrame:
    """Accounts per state and segment, with the segment's share of the state's accounts."""
    counts = rfm_with_place.groupBy("customer_state", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return counts.withColumn("share", share_of_total("customers", "customer_state")).orderBy(
        F.col("customer_state").asc_nulls_last(), "customer_segment"
    )


def customer_360(features_with_place: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """One wide row per account: place, purchase features, RFM and the target-year label."""
    rfm = rfm_analysis(
        features_with_place, config, keep=("order_count", "total_spent", "last_purchase", "last_purchase_year")
    )
    label = f"purchased_{config.target_year}"
    return rfm.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "order_count", "total_spent", "last_purchase", "last_purchase_year",
        "recency", "rfm_score", "customer_segment",
        (F.col("last_purchase_year") == F.lit(config.target_year)).cast(T.IntegerType()).alias(label),
    )


# --- approximate figures for very large tables ----------------------------------------


def approx_customers_by_state(buyers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per state (exact text, null a group).

    The sketch is insensitive to repeated rows and merges map-side, so it
    needs neither de-duplication nor a distinct-count shuffle.
    """
    return buyers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_user_count")
    ).orderBy(F.col("customer_state").asc_nulls_last())


def approx_monthly_active_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying accounts per purchase month ``yyyy-MM``."""
    return (
        orders.groupBy(month_label("order_purchase_timestamp").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_buyers"))
        .orderBy("month")
    )


QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_monetary_quantiles(
    metrics: DataFrame, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of money paid per buying account (frequency above 0).

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most ``1 / accuracy`` of the row count.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    values = metrics.where(F.col("frequency") > 0).agg(
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("values")
    )
    return values.select(F.posexplode(F.arrays_zip(probs.alias("p"), F.col("values").alias("value")))).select(
        F.col("col.p").alias("p"), F.col("col.value").cast("double").alias("value")
    ).orderBy("p")
