"""Datasets behind the dashboard panels, computed from stored or fresh tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.plans import customers, models, reports
from marketlens.schemas import MONEY_SUM
from marketlens.sources.files import load_results


def _states(trends: DataFrame) -> DataFrame:
    return trends.where(F.col("customer_state").isNotNull())


def _ranked(rows: DataFrame, measure: str) -> DataFrame:
    """Add ``state_total`` (sum of ``measure`` over the state's months) and
    ``state_rank`` (1, 2, ... by total descending, ties by state).

    The trend rows are already aggregated - one per state and month - so both
    are windows over them in one pass, instead of a second pass over the
    trend table joined back on the state.
    """
    by_state = Window.partitionBy("customer_state")
    ranking = Window.orderBy(F.col("state_total").desc(), F.col("customer_state"))
    return rows.withColumn("state_total", F.sum(measure).over(by_state)).withColumn(
        "state_rank", F.dense_rank().over(ranking).cast(T.IntegerType())
    )


def ranked_state_trends(trends: DataFrame) -> DataFrame:
    """Every state's monthly payment sales, with its total and rank by total."""
    ranked = _ranked(_states(trends), "total_sales")
    return ranked.select(
        "customer_state", "year", "month", "period", "total_sales",
        F.col("state_total").cast(MONEY_SUM).alias("state_total"), "state_rank",
    ).orderBy("state_rank", "year", "month")


def top_state_sales_trends(trends: DataFrame, k: int = 5) -> DataFrame:
    """Monthly payment sales of the ``k`` states with the largest total sales."""
    ranked = _ranked(_states(trends), "total_sales")
    return (
        ranked.where(F.col("state_rank") <= k)
        .select("customer_state", "year", "month", "period", "total_sales")
        .orderBy("customer_state", "year", "month")
    )


def most_active_state_trends(trends: DataFrame, k: int = 5) -> DataFrame:
    """Monthly order counts of the ``k`` states with the most months of sales.

    This ranks states by how many months they sold in, not by sales, so it
    can pick different states than :func:`top_state_sales_trends`.
    """
    ranked = _ranked(_states(trends).withColumn("__one", F.lit(1)), "__one")
    return (
        ranked.where(F.col("state_rank") <= k)
        .select("customer_state", "year", "month", "period", "order_count")
        .orderBy("customer_state", "year", "month")
    )


def refresh_dashboard(spark, results_dir: str, state: str | None = None,
                      config: AnalysisConfig = DEFAULT_CONFIG) -> dict:
    """Reload the stored cleaned and result tables and build every panel dataset.

    With ``state`` the regional panel shows that state only; otherwise the
    top ten states. Returns panel name to DataFrame.
    """
    return panel_datasets(load_results(spark, results_dir), state)


def panel_datasets(t: dict, state: str | None = None) -> dict:
    """Every panel dataset from the tables of a batch run, by name.

    ``customer_features`` is optional: with it, the regional panel joins nothing.
    """
    orders, lines, buyers = t["cleaned_orders"], t["cleaned_order_items"], t["cleaned_customers"]
    trends, clusters, rfm = t["sales_trends"], t["user_clusters"], t["rfm_analysis"]
    accounts = t.get("customer_features")
    kpi = reports.kpi_summary(orders, lines, buyers)
    regional = (
        reports.region_sales_for_state(orders, lines, buyers, state, accounts)
        if state is not None
        else reports.region_sales(orders, lines, buyers, accounts=accounts)
    )
    return {
        "kpi_summary": kpi,
        "kpi_cards": reports.kpi_cards(kpi),
        "monthly_order_counts": reports.monthly_order_counts(orders),
        "payment_mix": reports.payment_mix(t["cleaned_payments"]),
        "cluster_distribution": models.cluster_distribution(clusters),
        "cluster_profile": models.cluster_profile(clusters),
        "segment_distribution": customers.segment_distribution(rfm),
        "segment_profile": customers.segment_profile(rfm),
        "region_sales" if state is None else "region_sales_for_state": regional,
        "distinct_states": reports.distinct_states(buyers),
        "ranked_state_trends": ranked_state_trends(trends),
        "top_state_sales_trends": top_state_sales_trends(trends),
        "most_active_state_trends": most_active_state_trends(trends),
    }


# Figures shown as rows: panel, the column naming the row (if any), and the figures.
FIGURES = {
    "kpi_summary": (None, ("total_orders", "total_sales", "total_customers")),
    "monthly_order_counts": (None, ("order_count",)),
    "cluster_profile": ("cluster", ("customers", "avg_order_count", "avg_total_spent")),
    "cluster_distribution": ("cluster", ("customers",)),
    "segment_profile": ("customer_segment", ("customers", "avg_recency", "avg_frequency", "avg_monetary")),
    "segment_distribution": ("customer_segment", ("customers",)),
    "region_sales": ("customer_state", ("sales",)),
    "region_sales_for_state": ("customer_state", ("sales",)),
    "payment_mix": ("payment_type", ("cnt",)),
    "ranked_state_trends": ("customer_state", ("total_sales", "state_rank")),
    "top_state_sales_trends": ("customer_state", ("total_sales",)),
}


def panel_figures(panels: dict) -> DataFrame:
    """The figures of all panels in one table: a row per panel, item, month and measure."""
    parts = []
    for name, (item, measures) in FIGURES.items():
        if name not in panels:
            continue
        df = panels[name]
        month = F.lit(None)
        if "period" in df.columns:
            month = F.format_string("%04d-%02d", "year", "month")
        elif "month" in df.columns:
            month = F.col("month")
        rows = df.where(F.col(item).isNotNull()) if item else df
        parts.append(rows.select(
            F.lit(name).alias("panel"), (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
            month.cast("string").alias("month"), *[F.col(m).cast(MONEY_SUM).alias(m) for m in measures],
        ).unpivot(["panel", "item", "month"], list(measures), "measure", "value"))
    return reduce(DataFrame.unionByName, parts)
