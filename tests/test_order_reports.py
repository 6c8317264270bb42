"""Order, basket, seller and cohort reports on small tables with answers worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import quality, relational
from marketlens.plans import models, orders
from tests.conftest import as_bag, scratch_dir

ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, year int, month int"
BUYERS = "customer_id string, customer_unique_id string, customer_city string, customer_state string"
PAYMENTS = "order_id string, payment_value double"
LINES = "order_id string, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price double, freight_value double"


def _orders(spark, *rows):
    full = [(o, c, "delivered", datetime.fromisoformat(t), int(t[:4]), int(t[5:7])) for o, c, t in rows]
    return spark.createDataFrame(full, ORDERS)


def _line(order, product="p", price=1.0, freight=0.0, seller="s", limit=None):
    return (order, product, seller, limit, price, freight)


def test_payments_and_lines_never_multiply_each_other(spark):
    found = orders.order_payment_reconciliation(
        _orders(spark, *[(o, "c", "2017-01-01") for o in ("even", "over", "under", "free", "bare", "none")]),
        spark.createDataFrame([("even", 10.0), ("even", 5.0), ("over", 3.0), ("under", 1.0), ("bare", 2.0)], PAYMENTS),
        spark.createDataFrame(
            [_line("even", price=7.0, freight=0.5), _line("even", price=7.0, freight=0.5), _line("over", price=None, freight=2.9),
             _line("under", price=1.1), _line("free", price=4.0)], LINES),
    )
    assert {r.order_id: (float(r.difference), r.outcome) for r in found.collect()} == {
        "even": (0.0, "matched"), "over": (0.1, "overpaid"), "under": (-0.1, "underpaid"),
        "free": (-4.0, "no_payment"), "bare": (2.0, "no_lines"), "none": (0.0, "no_payment"),
    }


def test_an_order_counts_once_in_each_of_its_categories(spark):
    found = orders.order_category_trends(
        _orders(spark, ("a", "c", "2017-01-01"), ("b", "c", "2017-01-31")),
        spark.createDataFrame([_line("a", "pan"), _line("a", "pot", 2.0), _line("b", "pan", 4.0), _line("b", "lost", None)], LINES),
        spark.createDataFrame([("pan", " Kitchen\t"), ("pan", " Kitchen\t"), ("pot", "kitchen")],
                              "product_id string, product_category_name string"),
        spark.createDataFrame([("kitchen", "cookware")], "product_category_name string, product_category_name_english string"),
    )
    assert as_bag(found.collect()) == as_bag([
        ("kitchen", "cookware", 2017, 1, 2, 7.0), (None, None, 2017, 1, 1, 0.0),
    ])


def test_cohorts_count_persons_with_several_accounts_once(spark):
    buyers = spark.createDataFrame([("a1", "ann", "", ""), ("a2", "ann", "", ""), ("b", "bob", "", "")], BUYERS)
    bought = _orders(spark, ("1", "a1", "2016-12-31"), ("2", "a2", "2017-01-01"), ("3", "a1", "2017-01-09"),
                     ("4", "b", "2016-12-01"), ("5", "stranger", "2017-01-01"))
    assert as_bag(orders.customer_cohort_retention(bought, buyers).collect()) == as_bag([
        ("2016-12", 0, 2, 2, 100.0), ("2016-12", 1, 2, 1, 50.0),
    ])


def test_pairs_count_orders_and_not_lines(spark):
    lines = spark.createDataFrame(
        [_line("1", "a"), _line("1", "a"), _line("1", "B"), _line("2", "a"), _line("3", "B"), _line("4", "c"),
         _line("unknown", "c"), _line("unknown", "a")], LINES)
    held = orders.baskets(_orders(spark, *[(o, "c", "2017-01-01") for o in "1234"]), lines)
    pairs = orders.products_bought_together(held, orders.orders_per_product(held)).collect()
    assert [tuple(p) for p in pairs] == [("B", "a", 1, 2, 2, 1.0)]


def test_a_hand_over_at_the_agreed_time_is_punctual(spark):
    at = datetime(2017, 1, 1, 12)
    sent = _orders(spark, ("1", "c", "2017-01-01"), ("2", "c", "2017-01-01")).withColumn(
        "order_delivered_carrier_date", F.when(F.col("order_id") == "1", F.lit(at)).cast("timestamp_ntz"))
    lines = spark.createDataFrame([_line("1", limit=at), _line("1", limit=at.replace(hour=9, minute=30)), _line("1"),
                                   _line("2", limit=at), _line("2", seller="t", limit=at)], LINES)
    assert as_bag(orders.seller_dispatch_punctuality(sent, lines).collect()) == as_bag([
        ("s", 4, 2, 1, 50.0, 2.5), ("t", 1, 0, 0, None, None),
    ])


def test_the_profile_covers_empty_tables_and_finds_outliers(spark):
    prices = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (4.6,), (float("nan"),), (None,)], "price double")
    empty = spark.createDataFrame([], "price double, note string")
    found = quality.raw_data_profile({"prices": prices, "empty": empty})
    assert as_bag(found.collect()) == as_bag([
        ("prices", "price", 7, 2, 4, 2.0, 3.0, 1), ("empty", "price", 0, 0, 0, None, None, 0),
        ("empty", "note", 0, 0, 0, None, None, None),
    ])


def test_repeat_purchase_scores_beat_the_constant_guess(spark, sf001):
    out = scratch_dir("repeat-")
    rows = jobs.repeat_purchase_scores(spark, sf001, out).toPandas()
    train = rows[~rows.is_test]
    share = train.bought_2018.mean()
    assert rows.score.between(0, 1).all() and 0.1 < rows.is_test.mean() < 0.3
    assert ((train.score - train.bought_2018) ** 2).mean() <= 1.01 * share * (1 - share)
    assert spark.read.parquet(f"{out}/report").count() == 5


def test_repeat_purchase_history_looks_no_further_than_the_year_before(spark):
    buyers = spark.createDataFrame([("a1", "ann", "", ""), ("a2", "ann", "", ""), ("b", "bob", "", "")], BUYERS)
    bought = _orders(spark, ("1", "a1", "2017-12-30T12:00:00"), ("2", "a2", "2018-01-01"), ("3", "b", "2018-02-01"))
    history = models.repeat_purchase_history(bought, spark.createDataFrame([("1", 5.0), ("2", 7.0)], PAYMENTS), buyers)
    assert as_bag(history.collect()) == as_bag([("ann", 1, 5.0, 1, 1)])
    assert models.repeat_purchase_scores(history.where("false")).count() == 0


def test_a_hot_account_is_split_over_several_tasks(spark):
    out, n = scratch_dir("hot-"), 60_000
    account = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string"))
    moment = F.lit("2017-01-01 00:00:00").cast("timestamp_ntz")
    placed = spark.range(n).select(
        F.col("id").cast("string").alias("order_id"), account.alias("customer_id"), F.lit("paid").alias("order_status"),
        moment.alias("order_purchase_timestamp"), F.lit(2017).alias("year"), F.lit(1).alias("month"))
    people = placed.select("customer_id", F.lit("c").alias("customer_city"), F.lit("s").alias("customer_state")).distinct()
    lines = placed.select("order_id", F.lit(1).alias("order_item_id"), F.sha2("order_id", 256).alias("product_id"),
                          F.lit("s").alias("seller_id"), F.lit(1.0).alias("price"), F.lit(1.0).alias("freight_value"))
    for name, df in (("placed", placed), ("people", people), ("lines", lines)):
        df.write.parquet(f"{out}/{name}")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.files.maxPartitionBytes": "256k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        facts = relational.item_facts(*[spark.read.parquet(f"{out}/{name}") for name in ("lines", "placed", "people")])
        assert len(facts.collect()) == n
        assert "skew=true" in facts._jdf.queryExecution().executedPlan().toString()
        people, placed = spark.read.parquet(f"{out}/people"), spark.read.parquet(f"{out}/placed")
        orphans = quality.integrity_offenders(people.where("customer_id <> '1'"), placed, lines, lines)["orders_without_buyer"]
        assert [r.order_id for r in orphans.collect()] == ["1"]
        assert "skew=true" in orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
