"""Batch reports over the cleaned tables: places, payment mix, time of purchase,
order status, products, monthly trends and per-capita sales.

Two measures of sales are kept apart on purpose: payment sales (sum of cleaned
``payment_value``) and item sales (sum of order-line ``price``). Neither
filters on order status, so cancelled orders count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.scalar import format_amount, format_count, month_index, month_label, scaled_ratio
from marketlens.functions.text import fold_text
from marketlens.operators.cleaning import drop_missing, filter_equals, select_rename
from marketlens.operators.relational import (
    account_item_totals,
    account_payment_totals,
    count_by,
    distinct_values,
    join_population,
    keep_keys,
    money_sum,
    order_item_totals,
    order_payment_totals,
    order_payments,
    share_of_total,
    sort_by,
    summarize_by,
    top_k,
    with_place,
)
from marketlens.schemas import MONEY, MONEY_SUM

# --- buyers by place -----------------------------------------------------------
# Buyer rows hold one row per account, so the number of distinct accounts in a
# group is its row count: no distinct-count shuffle is needed.


def customers_by_state(buyer_rows: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` states (exact text, null a group) with the most buyer accounts."""
    counts = count_by(buyer_rows, "customer_state", name="user_count")
    return top_k(counts, "user_count", k, "customer_state")


def customers_by_city(buyer_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` city names with the most accounts, one name across states one group."""
    counts = count_by(buyer_rows, "customer_city", name="user_count")
    return top_k(counts, "user_count", k, "customer_city")


def customers_by_city_folded(buyer_rows: DataFrame, k: int = 20) -> DataFrame:
    """Like :func:`customers_by_city`, with names folded for case, accents and spacing.

    Accounts are first counted per stored spelling; only the distinct
    spellings go through the folding function, then their counts are summed.
    """
    per_spelling = count_by(buyer_rows, "customer_city", name="n")
    folded = per_spelling.withColumn("city_key", fold_text("customer_city"))
    counts = folded.groupBy("city_key").agg(F.sum("n").cast(T.LongType()).alias("user_count"))
    return top_k(counts, "user_count", k, "city_key")


def distinct_states(buyer_rows: DataFrame) -> DataFrame:
    """Sorted distinct non-null states, exact text, for the state selector."""
    return distinct_values(buyer_rows, "customer_state")


# --- payment sales by place ------------------------------------------------------
# Reports by place take ``accounts``, the stored rows of ``customers.account_features``
# with lines and places. Orders, payments and lines need not be joined again then.


def _payments_by(
    orders: DataFrame, payments: DataFrame, buyers: DataFrame, place: str, by=(), accounts: DataFrame | None = None
) -> DataFrame:
    if accounts is None:
        placed = with_place(account_payment_totals(orders, payments, by), buyers, (place,))
    else:
        placed = accounts.where("paid_orders > 0").withColumnRenamed("total_spent", "paid")
    return placed.groupBy(place, *by).agg(
        F.sum("paid_orders").cast(T.LongType()).alias("order_count"),
        F.sum("paid").cast(MONEY_SUM).alias("total_sales"),
    )


def spend_by_city(
    orders: DataFrame, payments: DataFrame, buyers: DataFrame, k: int = 15, accounts: DataFrame | None = None
) -> DataFrame:
    """The ``k`` cities (exact text, across states) with the largest cleaned payments."""
    sums = _payments_by(orders, payments, buyers, "customer_city", accounts=accounts)
    sums = select_rename(sums, {"customer_city": "customer_city", "total_sales": "gml_city"})
    return top_k(sums, "gml_city", k, "customer_city")


def spend_by_state(
    orders: DataFrame, payments: DataFrame, buyers: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Cleaned payments per state, every state with payments, largest first."""
    sums = _payments_by(orders, payments, buyers, "customer_state", accounts=accounts)
    sums = select_rename(sums, {"customer_state": "customer_state", "total_sales": "gml_state"})
    return sort_by(sums, ["gml_state", "customer_state"], [True, False])


def state_monthly_sales(orders: DataFrame, payments: DataFrame, buyers: DataFrame) -> DataFrame:
    """Paid orders and payment sales per state, purchase year and month.

    ``period = year * 12 + month`` orders months in time. This is the trend
    table behind the state panels and the per-state trend lines.
    """
    rows = _payments_by(orders, payments, buyers, "customer_state", ("year", "month"))
    return rows.select(
        "customer_state",
        "year",
        "month",
        "order_count",
        "total_sales",
        month_index("year", "month").alias("period"),
    ).orderBy(F.col("customer_state").asc_nulls_last(), "year", "month")


# --- payments ----------------------------------------------------------------------


def payment_mix(payments: DataFrame) -> DataFrame:
    """Cleaned payment rows and their share per payment type (exact text, null a group)."""
    counts = count_by(payments, "payment_type").withColumn("pct", share_of_total("cnt"))
    return sort_by(counts, ["cnt", "payment_type"], [True, False])


def _paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per cleaned order with at least one cleaned payment."""
    return order_payments(orders.select("order_id", "weekday", "hour"), order_payment_totals(payments))


def weekday_hour_grid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid orders and payment sales per weekday (Monday = 0) and hour."""
    return (
        _paid_orders(orders, payments)
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("paid").cast(MONEY_SUM).alias("total_sales"))
        .orderBy("weekday", "hour")
    )


def _paid_by(orders: DataFrame, payments: DataFrame, key: str, measure: str) -> DataFrame:
    grouped = _paid_orders(orders, payments).groupBy(key)
    if measure == "order_count":
        out = grouped.agg(F.count(F.lit(1)).alias("order_count"))
    else:
        out = grouped.agg(F.sum("paid").cast(MONEY_SUM).alias("total_sales"))
    return out.orderBy(key)


def orders_by_weekday(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct paid orders per weekday of purchase, Monday = 0."""
    return _paid_by(orders, payments, "weekday", "order_count")


def sales_by_weekday(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Exact payment sales per weekday of purchase."""
    return _paid_by(orders, payments, "weekday", "total_sales")


def orders_by_hour(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct paid orders per hour of purchase."""
    return _paid_by(orders, payments, "hour", "order_count")


def sales_by_hour(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Exact payment sales per hour of purchase."""
    return _paid_by(orders, payments, "hour", "total_sales")


# --- orders ------------------------------------------------------------------------


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Cleaned orders per status (exact text, null a group), most frequent first."""
    return sort_by(count_by(orders, "order_status"), ["cnt", "order_status"], [True, False])


def monthly_order_trend(orders: DataFrame) -> DataFrame:
    """Distinct cleaned orders per purchase year and month, with an unpadded label.

    Cleaned orders hold one row per order, so counting rows counts distinct
    orders without a second, distinct-count shuffle.
    """
    return (
        count_by(orders, ["year", "month"], name="order_count")
        .withColumn("period", F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string")))
        .orderBy("year", "month")
    )


def monthly_order_counts(orders: DataFrame) -> DataFrame:
    """Cleaned orders per purchase month labelled ``yyyy-MM``, in month order."""
    return count_by(orders, month_label("order_purchase_timestamp").alias("month"), name="order_count").orderBy("month")


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    """Cleaned orders per purchase month and status."""
    counts = count_by(orders, [month_label("order_purchase_timestamp").alias("month"), "order_status"])
    return sort_by(counts, ["month", "order_status"])


# --- products and item sales ---------------------------------------------------------


def top_products_by_price(lines: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` products with the highest mean line price, unrounded.

    The mean is the exact cent sum divided by the count of non-null prices,
    so it does not depend on the order rows are summed in.
    """
    means = lines.groupBy("product_id").agg(
        (money_sum("price").cast("double") / F.count("price")).alias("avg_price")
    )
    return top_k(means, "avg_price", k, "product_id")


def _item_sales_by_state(
    orders: DataFrame, lines: DataFrame, buyers: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    if accounts is None:
        placed = with_place(account_item_totals(orders, lines), buyers)
    else:
        placed = accounts.where("sold_orders > 0")
    return placed.groupBy("customer_state").agg(
        F.sum("item_sales").cast(MONEY_SUM).alias("sales")
    )


def region_sales(
    orders: DataFrame, lines: DataFrame, buyers: DataFrame, k: int = 10, accounts: DataFrame | None = None
) -> DataFrame:
    """The ``k`` states with the largest item sales; a null state is dropped."""
    sums = drop_missing(_item_sales_by_state(orders, lines, buyers, accounts), ["customer_state"])
    return top_k(sums, "sales", k, "customer_state")


def region_sales_for_state(
    orders: DataFrame, lines: DataFrame, buyers: DataFrame, state: str = "SP", accounts: DataFrame | None = None
) -> DataFrame:
    """Item sales of one state chosen by exact text; no row when it has no items.

    Without a state (None), every state. The filter reaches the buyer rows before any join.
    """
    if accounts is not None:
        accounts = filter_equals(accounts, "customer_state", state)
    return _item_sales_by_state(orders, lines, filter_equals(buyers, "customer_state", state), accounts)


def region_per_capita(
    orders: DataFrame, lines: DataFrame, buyers: DataFrame, population: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Item sales per million residents for states with a known population.

    Sales are summed per state before the (state-grain) population join.
    """
    sales = drop_missing(_item_sales_by_state(orders, lines, buyers, accounts), ["customer_state"])
    joined = join_population(sales.withColumnRenamed("customer_state", "state"), population)
    return joined.select(
        F.col("state"),
        F.col("sales"),
        F.col("population").cast(T.LongType()),
        scaled_ratio("sales", "population").alias("sales_per_capita"),
    ).orderBy(F.col("sales_per_capita").desc_nulls_last(), "state")


def state_scorecard(
    buyers: DataFrame, orders: DataFrame, payments: DataFrame, lines: DataFrame, population: DataFrame
) -> DataFrame:
    """One row per buyer state: accounts, cleaned orders, payment and item sales,
    population and item sales per million residents.

    Payments and lines are summed per order and joined to one pass over the
    orders, which is then reduced to one row per account before the buyers join.
    """
    per_account = (
        orders.select("order_id", "customer_id")
        .join(order_payment_totals(payments), "order_id", "left")
        .join(order_item_totals(lines), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"), F.sum("item_sales").alias("item_sales"))
    )
    placed = buyers.select("customer_id", "customer_state").join(per_account, "customer_id", "left")
    per_state = placed.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast(T.LongType()).alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_SUM).alias("payment_sales"),
        F.coalesce(F.sum("item_sales"), F.lit(0)).cast(MONEY_SUM).alias("item_sales"),
    )
    with_pop = per_state.join(population, per_state["customer_state"] == population["state"], "left")
    return with_pop.select(
        "customer_state",
        "accounts",
        "orders",
        "payment_sales",
        "item_sales",
        F.col("population").cast(T.LongType()),
        scaled_ratio("item_sales", "population").alias("sales_per_capita"),
    ).orderBy(F.col("customer_state").asc_nulls_last())


# --- dashboard headline figures -------------------------------------------------------


def kpi_summary(orders: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row: cleaned orders, item sales over all distinct lines, buyer accounts.

    The three figures come from three tables and are not reconciled; each is
    a global aggregate, and the three one-row results are folded into one row
    by a second tiny aggregate rather than a cross join.
    """
    parts = [
        orders.agg(F.count(F.lit(1)).alias("v")).select(
            F.col("v").alias("total_orders"), F.lit(None).cast(MONEY_SUM).alias("total_sales"),
            F.lit(None).cast("bigint").alias("total_customers")),
        lines.agg(money_sum("price").alias("v")).select(
            F.lit(None).cast("bigint").alias("total_orders"), F.col("v").alias("total_sales"),
            F.lit(None).cast("bigint").alias("total_customers")),
        buyers.agg(F.count(F.lit(1)).alias("v")).select(
            F.lit(None).cast("bigint").alias("total_orders"), F.lit(None).cast(MONEY_SUM).alias("total_sales"),
            F.col("v").alias("total_customers")),
    ]
    folded = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return folded.agg(
        F.max("total_orders").alias("total_orders"),
        F.max("total_sales").cast(MONEY_SUM).alias("total_sales"),
        F.max("total_customers").alias("total_customers"),
    )


def kpi_cards(kpi: DataFrame, currency: str = "R$") -> DataFrame:
    """The headline figures as display text: ``1,234,567`` and ``R$13,591,643.70``."""
    return kpi.select(
        format_count("total_orders").alias("orders_text"),
        format_amount(F.coalesce(F.col("total_sales"), F.lit(0).cast(MONEY)), 2, currency).alias("sales_text"),
        format_count("total_customers").alias("customers_text"),
    )


# --- delivery and sellers ---------------------------------------------------------------

MICROS_PER_DAY = 86_400_000_000


def delivery_performance(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per buyer state and purchase month: delivered orders, on-time share, mean
    delivery days and mean days late of late orders.

    An order is delivered when it has a delivery time, and on time when it
    arrived on or before the promised day. Delivery time is summed in whole
    microseconds, so the mean does not depend on summation order. Orders are
    reduced per account and month before the buyer join, like the sales
    reports.
    """
    delivered = F.col("order_delivered_customer_date")
    promised = F.col("order_estimated_delivery_date")
    micros = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), delivered)
    late_days = F.datediff(F.to_date(delivered), F.to_date(promised))
    is_late = delivered.isNotNull() & promised.isNotNull() & (late_days > 0)
    per_account = (
        orders.where(delivered.isNotNull())
        .select("customer_id", month_label("order_purchase_timestamp").alias("month"),
                micros.alias("micros"), is_late.alias("late"), promised.isNotNull().alias("promised"), F.when(is_late, late_days).alias("late_days"))
        .groupBy("customer_id", "month")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.sum(F.col("late").cast("long")).alias("late"),
            F.sum(F.col("promised").cast("long")).alias("promised"),
            F.sum("micros").alias("micros"),
            F.sum("late_days").alias("late_days"),
        )
    )
    per_state = with_place(per_account, buyers).groupBy("customer_state", "month").agg(
        F.sum("delivered").cast(T.LongType()).alias("delivered_orders"),
        F.sum("late").cast(T.LongType()).alias("late_orders"),
        F.sum("promised").alias("promised"),
        F.sum("micros").alias("micros"),
        F.sum("late_days").alias("late_days"),
    )
    return per_state.select(
        "customer_state",
        "month",
        "delivered_orders",
        F.try_divide(F.lit(100.0) * (F.col("promised") - F.col("late_orders")), F.col("promised"))
        .alias("on_time_pct"),
        (F.col("micros") / F.col("delivered_orders") / F.lit(float(MICROS_PER_DAY))).alias("avg_delivery_days"),
        F.try_divide(F.col("late_days").cast("double"), F.col("late_orders").cast("double")).alias("avg_days_late"),
    ).orderBy(F.col("customer_state").asc_nulls_last(), "month")


def top_sellers_by_sales(orders: DataFrame, lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the largest item sales over lines of cleaned orders,
    with their orders, items and share of all such sales.

    Lines are first reduced per (order, seller), which spreads a seller with a
    large share of the lines over many tasks, and the distinct order count is
    then a row count.
    """
    per_order = lines.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), money_sum("price").alias("sales")
    )
    per_order = keep_keys(per_order, orders.select("order_id"), "order_id")
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast(T.LongType()).alias("items"),
        F.sum("sales").cast(MONEY_SUM).alias("sales"),
    )
    # The share needs the total over all sellers. Rather than a window over
    # every seller's row, the top k rows and one global-total row (a partial
    # aggregate) are unioned, and the window runs over those k + 1 rows.
    top = top_k(per_seller, "sales", k, "seller_id").withColumn("__total", F.lit(False))
    total = per_seller.agg(F.sum("sales").cast(MONEY_SUM).alias("sales")).select(
        F.lit(None).cast("string").alias("seller_id"), F.lit(None).cast("long").alias("orders"),
        F.lit(None).cast("long").alias("items"), "sales", F.lit(True).alias("__total"),
    )
    grand = F.max(F.when(F.col("__total"), F.col("sales").cast("double"))).over(Window.partitionBy())
    return (
        top.unionByName(total)
        .withColumn("share_pct", F.lit(100.0) * F.col("sales").cast("double") / grand)
        .where(~F.col("__total"))
        .select("seller_id", "orders", "items", "sales", "share_pct")
        .orderBy(F.col("sales").desc_nulls_last(), F.col("seller_id").asc_nulls_last())
    )


def payment_installments_mix(payments: DataFrame) -> DataFrame:
    """Cleaned payments per payment type and number of instalments: rows, exact
    value, and the count's share of its type's payments."""
    counts = payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), money_sum("payment_value").alias("total_value")
    )
    return counts.withColumn("share_of_type", share_of_total("payments", "payment_type")).orderBy(
        F.col("payment_type").asc_nulls_last(), "payment_installments"
    )


def freight_by_state(orders: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per buyer state: lines, exact item sales and freight of cleaned orders, and
    freight as a percentage of item sales. Lines are reduced per account first."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), money_sum("price").alias("sales"), money_sum("freight_value").alias("freight")
    )
    sold = orders.select("order_id", "customer_id").join(per_order, "order_id", "inner")
    per_account = summarize_by(sold, "customer_id", {name: ("sum", name) for name in ("items", "sales", "freight")})
    per_state = with_place(per_account, buyers).groupBy("customer_state").agg(
        F.sum("items").cast(T.LongType()).alias("items"),
        F.sum("sales").cast(MONEY_SUM).alias("item_sales"),
        F.sum("freight").cast(MONEY_SUM).alias("freight"),
    )
    return per_state.withColumn(
        "freight_pct", F.lit(100.0) * F.try_divide(F.col("freight").cast("double"), F.col("item_sales").cast("double"))
    ).orderBy(F.col("customer_state").asc_nulls_last())
