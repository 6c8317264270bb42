"""Reports on single orders, baskets, sellers and customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.scalar import month_index, month_of_index, trim_white_space
from marketlens.operators.relational import money_sum, order_payment_totals
from marketlens.schemas import MONEY_SUM

MICROS_PER_HOUR = 3_600_000_000


def unseen_exports(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """The exports that ``stored`` does not hold yet, so that a batch can be loaded again without harm."""
    return exports.join(stored, ["order_id", "exported_at"], "left_anti")


def order_history(exports: DataFrame) -> DataFrame:
    """Every state in which an order was exported, with the period in which it was valid.

    Exports in a row that differ in nothing but their time are one version. All
    exports of one order meet in one task, which are few.
    """
    state = [c for c in schemas.PURCHASE_ORDERS.names if c not in ("order_id", "exported_at")]
    in_time = Window.partitionBy("order_id").orderBy("exported_at")
    before = F.lag(F.struct(*state)).over(in_time)
    starts = exports.withColumn("new_state", ~F.struct(*state).eqNullSafe(before)).where("new_state")
    valid_to = F.lead("exported_at").over(in_time)
    return starts.select(
        "order_id",
        F.row_number().over(in_time).alias("version"),
        F.col("exported_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *state,
    )


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame, lines: DataFrame) -> DataFrame:
    """What was paid for each order against the price and freight of its lines.

    Payments and lines are summed per order before the joins, so they never
    multiply each other. A null price counts as 0.
    """
    charged = lines.groupBy("order_id").agg(money_sum("price").alias("price"), money_sum("freight_value").alias("freight"))
    nothing = F.lit(0).cast(MONEY_SUM)
    sums = (
        orders.select("order_id", "order_status")
        .join(order_payment_totals(payments), "order_id", "left")
        .join(charged.withColumn("has_lines", F.lit(True)), "order_id", "left")
        .withColumn("no_payment", F.col("payment_rows").isNull())
        .withColumn("paid", F.coalesce("paid", nothing))
        .withColumn("charged", (F.coalesce("price", nothing) + F.coalesce("freight", nothing)).cast(MONEY_SUM))
        .withColumn("difference", (F.col("paid") - F.col("charged")).cast(MONEY_SUM))
    )
    outcome = (
        F.when(F.col("no_payment"), "no_payment")
        .when(F.col("has_lines").isNull(), "no_lines")
        .when(F.col("difference") == 0, "matched")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return sums.select("order_id", "order_status", "paid", "charged", "difference", outcome.alias("outcome"))


def order_category_trends(orders: DataFrame, lines: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """Orders and item sales per product category, purchase year and month.

    Product rows are joined as stored, repeated ones included, and the copies
    they cause are folded afterwards: a join on plain tables lets Spark split the
    task of a best-selling product.
    """
    text = F.lower(trim_white_space(F.col("product_category_name")))
    categories = products.select("product_id", F.nullif(text, F.lit("")).alias("category"))
    per_product = lines.groupBy("order_id", "product_id").agg(money_sum("price").alias("sales"))
    per_order = (
        per_product.join(categories, "product_id", "left")
        .groupBy("order_id", "product_id").agg(F.max("category").alias("category"), F.max("sales").alias("sales"))
        .groupBy("order_id", "category").agg(F.sum("sales").alias("sales"))
    )
    per_month = per_order.join(orders.select("order_id", "year", "month"), "order_id").groupBy(
        "category", "year", "month"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("item_sales"),
    )
    english = names.select(
        F.col("product_category_name").alias("category"), F.col("product_category_name_english").alias("category_english")
    )
    return per_month.join(english, "category", "left").select(
        "category", "category_english", "year", "month", "orders", "item_sales"
    )


def customer_cohort_retention(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Share of each month's new customers who buy again in later months.

    Counts persons, who may own several accounts. Orders are reduced to the
    months in which an account bought before they meet the buyers, so the
    window over a person holds one row per month at most.
    """
    active = (
        orders.select("customer_id", month_index("year", "month").alias("period")).distinct()
        .join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", "period").distinct()
        .withColumn("first", F.min("period").over(Window.partitionBy("customer_unique_id")))
    )
    counts = active.groupBy("first", (F.col("period") - F.col("first")).cast(T.IntegerType()).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_persons")
    )
    # Everybody is active in the month of the first purchase, which makes it the largest count.
    size = F.max("active_persons").over(Window.partitionBy("first"))
    return counts.select(
        month_of_index("first").alias("cohort_month"), "months_since", size.alias("cohort_size"), "active_persons",
        (F.lit(100.0) * F.col("active_persons") / size).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")


def baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The different products of each cleaned order."""
    return lines.join(orders, "order_id", "left_semi").select("order_id", "product_id").distinct()


def orders_per_product(product_rows: DataFrame) -> DataFrame:
    """Number of orders holding each product, from :func:`baskets`."""
    return product_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def products_bought_together(product_rows: DataFrame, product_orders: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    Store both inputs first: each is read several times, and joins on stored
    tables can be split where one product is in a large share of the pairs.
    """
    a = product_rows.select("order_id", F.col("product_id").alias("product_a"))
    b = product_rows.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    n = product_rows.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (
        pairs.join(product_orders.toDF("product_a", "orders_a"), "product_a")
        .join(product_orders.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def persons_products(product_rows: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """The different products that each person has bought, over all of the person's accounts."""
    bought = product_rows.join(orders.select("order_id", "customer_id"), "order_id").select("customer_id", "product_id")
    return bought.distinct().join(buyers.select("customer_id", "customer_unique_id"), "customer_id").select(
        "customer_unique_id", "product_id"
    ).distinct()


def equal_tastes(owned: DataFrame) -> DataFrame:
    """One row per person with ``like``, the first person who has bought exactly the same products.

    Most people have bought one product, many of them the same. What is worked out
    for one of them holds for all. Equal sets are found by their size and two hashes.
    """
    mark = owned.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("product_id")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "product_id")).alias("h2"),
    )
    first = mark.groupBy("n", "h1", "h2").agg(F.min("customer_unique_id").alias("like"))
    return mark.join(first, ["n", "h1", "h2"]).select("customer_unique_id", "like", "n")


def scored_products(
    owned: DataFrame, pairs: DataFrame, product_orders: DataFrame, k: int, many: int
) -> DataFrame:
    """(like, product_id, score): for each person in ``owned`` at least the ``k`` best-scored products not bought yet.

    A product with more than ``many`` partners is in the hands of many persons, so
    the partners are not listed for each of them. Those products that a person has
    are a bundle, scored once for all who have the same one. Only its best partners
    matter, unless another product of the person leads to them too: these are
    looked up. A score may be given twice, once without the other products' share;
    the larger one is right.
    """
    together = pairs.select(F.inline(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), "orders_together"),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), "orders_together"),
    )))
    popular = together.groupBy("product_id").agg(F.count(F.lit(1)).alias("partners")).where(
        F.col("partners") > many
    ).select("product_id")
    bundles = owned.join(popular, "product_id").groupBy("like", "n").agg(
        F.array_sort(F.collect_set("product_id")).alias("bundle")
    )
    scores = bundles.groupBy("bundle").agg(F.max("n").alias("most")).select(
        "bundle", "most", F.explode("bundle").alias("product_id")
    ).join(together, "product_id").groupBy("bundle", "most", F.col("other").alias("product_id")).agg(
        F.sum("orders_together").alias("bundle_score")
    )
    # Of the first n + k partners, a person with n products lacks at least k.
    order = Window.partitionBy("bundle").orderBy(F.col("bundle_score").desc(), F.col("orders").desc(), "product_id")
    best = scores.join(product_orders, "product_id").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= F.col("most") + k
    ).select("bundle", "place", "product_id", "bundle_score")
    from_bundles = bundles.join(best, "bundle").where(F.col("place") <= F.col("n") + k).select(
        "like", "product_id", F.col("bundle_score").alias("score")
    )
    others = owned.join(popular, "product_id", "left_anti").join(together, "product_id").groupBy(
        "like", F.col("other").alias("product_id")
    ).agg(F.sum("orders_together").alias("score"))
    from_others = others.join(bundles.select("like", "bundle"), "like", "left").join(
        scores.select("bundle", "product_id", "bundle_score"), ["bundle", "product_id"], "left"
    ).select("like", "product_id", (F.col("score") + F.coalesce("bundle_score", F.lit(0))).alias("score"))
    return from_bundles.unionByName(from_others)


def product_recommendations(
    owned: DataFrame, tastes: DataFrame, pairs: DataFrame, product_orders: DataFrame, k: int = 5, many: int = 200
) -> DataFrame:
    """The ``k`` products that each person has not bought yet and that go best with those bought.

    ``owned`` comes from :func:`persons_products`, ``tastes`` from :func:`equal_tastes`,
    ``pairs`` from :func:`products_bought_together` and ``product_orders`` from
    :func:`orders_per_product`; store them first. A product scores the number of
    orders that it shares with each product bought, summed up. Ties, and products
    without any shared order, go by their own number of orders, then by id.
    """
    owned = owned.join(tastes.where(F.col("customer_unique_id") == F.col("like")), "customer_unique_id").select(
        "like", "product_id", "n"
    )
    scored = scored_products(owned, pairs, product_orders, k, many)
    # The best-selling products fill up: of n + k of them, a person with n products lacks at least k.
    most = (owned.agg(F.max("n")).first()[0] or 0) + k
    best = product_orders.orderBy(F.col("orders").desc(), "product_id").limit(most).withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("orders").desc(), "product_id"))
    ).select("place", "product_id")
    popular = owned.select("like", "n").distinct().select(
        "like", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + k)).alias("place")
    ).join(best, "place").select("like", "product_id", F.lit(0).cast("long").alias("score"))
    candidates = scored.unionByName(popular).groupBy("like", "product_id").agg(F.max("score").alias("score")).join(
        owned.select("like", "product_id"), ["like", "product_id"], "left_anti"
    ).join(product_orders, "product_id")
    order = Window.partitionBy("like").orderBy(F.col("score").desc(), F.col("orders").desc(), "product_id")
    chosen = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return tastes.join(chosen, "like").select("customer_unique_id", "rank", "product_id", "score")


def seller_dispatch_punctuality(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How often, and by how many hours, each seller hands items over after the agreed time."""
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    late = F.when(carrier > limit, F.timestamp_diff("MICROSECOND", limit, carrier))
    per_seller = (
        lines.join(orders.select("order_id", "order_delivered_carrier_date"), "order_id")
        .select("seller_id", (carrier.isNotNull() & limit.isNotNull()).alias("dispatched"), late.alias("late"))
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if("dispatched").alias("dispatched_items"),
            F.count("late").alias("late_items"),
            F.sum("late").alias("late_micros"),
        )
    )
    return per_seller.select(
        "seller_id", "items", "dispatched_items", "late_items",
        F.try_divide(F.lit(100.0) * F.col("late_items"), F.col("dispatched_items")).alias("late_pct"),
        F.try_divide(F.col("late_micros") / F.lit(float(MICROS_PER_HOUR)), F.col("late_items")).alias("avg_hours_late"),
    )
