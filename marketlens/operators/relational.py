"""Joins, aggregations, shares and top-k used by the reports.

Two fact tables feed the sales reports: payments (one row per payment) and
order lines (one row per item). They are never joined to each other, since
that would multiply both measures.

The report plans aggregate before they join. Payments and lines are first
reduced to one row per order, orders to one row per account (or per account
and month), and only then joined to the buyer dimension. Every join then has
a unique key on both sides, so no key - however many orders one account
holds - fans out or lands whole in one task, and far less data is shuffled
than by joining the raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.schemas import MONEY, MONEY_SUM


def _cols(cols) -> list:
    if cols is None:
        return []
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def money_sum(c) -> Column:
    """Exact sum of an amount column, as ``decimal(38,2)``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(MONEY)).cast(MONEY_SUM)


# --- joins -----------------------------------------------------------------


def order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders inner-joined to their payments; orders without a payment vanish."""
    return orders.join(payments, "order_id", "inner")


def payment_facts(payments: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per payment of a cleaned order of a known buyer, with order and place."""
    order_cols = orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "year", "month", "hour", "weekday"
    )
    places = buyers.select("customer_id", "customer_city", "customer_state")
    return (
        payments.join(order_cols, "order_id", "inner")
        .join(places, "customer_id", "inner")
        .select(
            "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
            "customer_id", "order_status", "order_purchase_timestamp", "year", "month", "hour", "weekday",
            "customer_city", "customer_state",
        )
    )


def item_facts(lines: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per order line of a cleaned order of a known buyer, with order and place."""
    order_cols = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "year", "month")
    places = buyers.select("customer_id", "customer_city", "customer_state")
    return (
        lines.join(order_cols, "order_id", "inner")
        .join(places, "customer_id", "inner")
        .select(
            "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
            "customer_id", "order_status", "order_purchase_timestamp", "year", "month",
            "customer_city", "customer_state",
        )
    )


def customer_activity(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every customer left-joined to orders, then to payments: one row per payment,
    one per unpaid order and one per customer without orders.

    This is the literal row set behind the joined order count; the customer
    features compute the same figures without materialising it.
    """
    return customers.join(orders, "customer_id", "left").join(payments, "order_id", "left")


def join_population(sales: DataFrame, population: DataFrame, on: str = "state") -> DataFrame:
    """Inner join on the state text; states without a population drop.

    Both sides are at state grain, so adaptive execution broadcasts whichever
    is small from its measured size.
    """
    return sales.join(population, on, "inner")


def keep_keys(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi-join)."""
    return df.join(keys, on, "left_semi")


# --- pre-aggregation ---------------------------------------------------------


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: number of payment rows and exact amount paid."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        money_sum("payment_value").alias("paid"),
    )


def order_item_totals(lines: DataFrame) -> DataFrame:
    """Per order: number of lines and exact sum of non-null prices."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        money_sum("price").alias("item_sales"),
    )


def account_payment_totals(orders: DataFrame, payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per account (and ``by`` columns of the order): paid orders and amount paid.

    Only orders with at least one payment count. Each order belongs to one
    account and one month, so distinct order counts stay additive when these
    rows are later summed by place.
    """
    paid = orders.select("order_id", "customer_id", *by).join(order_payment_totals(payments), "order_id", "inner")
    return paid.groupBy("customer_id", *by).agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.sum("payment_rows").alias("payment_rows"),
        F.sum("paid").cast(MONEY_SUM).alias("paid"),
    )


def account_item_totals(orders: DataFrame, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per account (and ``by`` columns): item rows and exact item sales."""
    sold = orders.select("order_id", "customer_id", *by).join(order_item_totals(lines), "order_id", "inner")
    return sold.groupBy("customer_id", *by).agg(
        F.sum("item_rows").alias("item_rows"),
        F.sum("item_sales").cast(MONEY_SUM).alias("item_sales"),
    )


def with_place(account_rows: DataFrame, buyers: DataFrame, cols=("customer_state",)) -> DataFrame:
    """Attach buyer place columns to per-account rows; unknown accounts drop."""
    return account_rows.join(buyers.select("customer_id", *cols), "customer_id", "inner")


# --- aggregations ------------------------------------------------------------


def count_by(df: DataFrame, keys, col: str | None = None, name: str = "cnt") -> DataFrame:
    """Rows per group, or non-null values of ``col`` per group."""
    counted = F.count(F.lit(1)) if col is None else F.count(col)
    return df.groupBy(*_cols(keys)).agg(counted.alias(name))


def count_distinct_by(df: DataFrame, keys, col: str, name: str = "cnt") -> DataFrame:
    """Exact distinct count per group (never the approximate form)."""
    return df.groupBy(*_cols(keys)).agg(F.count_distinct(col).alias(name))


def summarize_by(df: DataFrame, keys, measures: dict) -> DataFrame:
    """Several aggregates in one pass: ``{"out": ("sum"|"avg"|"max"|"min"|"count", col)}``.

    No keys gives one global row.
    """
    funcs = {"sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min, "count": F.count}
    return df.groupBy(*_cols(keys)).agg(*[funcs[f](c).alias(out) for out, (f, c) in measures.items()])


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency table of non-null values, largest first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(col).asc())
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


def keep_groups_min_size(df: DataFrame, keys, n: int = 3) -> DataFrame:
    """Rows of groups holding at least ``n`` rows.

    Counted with a partial aggregation and applied with a null-safe
    semi-join (a null key is a group of its own), so a large group is never
    gathered into one task.
    """
    keys = _cols(keys)
    big = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= n)
    big = big.select(*[F.col(k).alias(f"__key_{k}") for k in keys])
    cond = [df[k].eqNullSafe(big[f"__key_{k}"]) for k in keys]
    return df.join(big, cond, "left_semi")


def share_of_total(col: str, partition_by=None) -> Column:
    """``100 * col / total`` over the whole (or partitioned) result, unrounded.

    Use on aggregated rows only: an unpartitioned window gathers its input
    into one task.
    """
    w = Window.partitionBy(*_cols(partition_by))
    return F.lit(100.0) * F.col(col).cast("double") / F.sum(F.col(col).cast("double")).over(w)


# --- sorting -----------------------------------------------------------------


def sort_by(df: DataFrame, cols, descending=False) -> DataFrame:
    cols = _cols(cols)
    flags = descending if isinstance(descending, (list, tuple)) else [descending] * len(cols)
    return df.orderBy(*[
        (F.col(c) if isinstance(c, str) else c).desc_nulls_last() if d
        else (F.col(c) if isinstance(c, str) else c).asc_nulls_last()
        for c, d in zip(cols, flags)
    ])


def top_k(df: DataFrame, measure: str, k: int, tiebreak=None) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``tiebreak`` ascending, nulls last.

    Planned as a single take-ordered step: each task keeps its own top k and
    only those rows meet in the final merge.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _cols(tiebreak)]
    return df.orderBy(*order).limit(k)
