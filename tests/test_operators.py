"""Generic operators against brute-force Python over small made-up rows with nulls and repeats."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions import equals_flag, round_measure, scaled_ratio
from marketlens.operators import cleaning, relational
from marketlens.plans import customers
from tests import fixtures

ROWS = [
    ("a", "x", 1), ("a", "x", 1), ("a", "y", None), ("b", None, 3),
    (None, "x", 4), ("b", "y", 5), ("c", "z", 6), ("c", "z", 6), ("a", "y", 2),
]
SCHEMA = "k string, v string, n int"


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_counts_and_distinct_counts(spark):
    df = _df(spark)
    rows = {r.k: r.cnt for r in relational.count_by(df, "k").collect()}
    assert rows == dict(Counter(k for k, _, _ in ROWS))
    non_null = {r.k: r.cnt for r in relational.count_by(df, "k", "n").collect()}
    assert non_null == {k: sum(1 for kk, _, n in ROWS if kk == k and n is not None) for k in rows}
    distinct = {r.k: r.cnt for r in relational.count_distinct_by(df, "k", "v").collect()}
    assert distinct == {k: len({v for kk, v, _ in ROWS if kk == k and v is not None}) for k in rows}


def test_summaries_with_and_without_keys(spark):
    df = _df(spark)
    total = relational.summarize_by(df, None, {"s": ("sum", "n"), "m": ("max", "n"), "c": ("count", "n")}).first()
    ns = [n for _, _, n in ROWS if n is not None]
    assert (total.s, total.m, total.c) == (sum(ns), max(ns), len(ns))
    by_k = {r.k: r.a for r in relational.summarize_by(df, "k", {"a": ("avg", "n")}).collect()}
    for k, a in by_k.items():
        vals = [n for kk, _, n in ROWS if kk == k and n is not None]
        assert a == (sum(vals) / len(vals) if vals else None)


def test_value_counts_and_distinct_values_drop_nulls(spark):
    df = _df(spark)
    counts = [(r.v, r["count"]) for r in relational.value_counts(df, "v").collect()]
    expected = Counter(v for _, v, _ in ROWS if v is not None)
    assert counts == sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [r.k for r in relational.distinct_values(df, "k").collect()] == ["a", "b", "c"]


def test_min_group_size_keeps_whole_groups(spark):
    df = _df(spark)
    sizes = Counter(k for k, _, _ in ROWS)
    for n in (1, 2, 3):
        kept = relational.keep_groups_min_size(df, "k", n).collect()
        assert Counter(tuple(r) for r in kept) == Counter(r for r in ROWS if sizes[r[0]] >= n)


def test_shares_sum_to_a_hundred_overall_and_per_group(spark):
    counts = relational.count_by(_df(spark), ["k", "v"])
    overall = counts.withColumn("pct", relational.share_of_total("cnt")).collect()
    assert abs(sum(r.pct for r in overall) - 100) < 1e-9
    per_k = counts.withColumn("pct", relational.share_of_total("cnt", "k")).groupBy("k").agg(F.sum("pct").alias("t"))
    assert all(abs(r.t - 100) < 1e-9 for r in per_k.collect())


def test_sort_and_top_k_break_ties_by_key_with_nulls_last(spark):
    df = relational.count_by(_df(spark), "k")
    top = [(r.k, r.cnt) for r in relational.top_k(df, "cnt", 3, "k").collect()]
    expected = sorted(Counter(k for k, _, _ in ROWS).items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert top == expected[:3]
    ordered = [r.k for r in relational.sort_by(df, "k").collect()]
    assert ordered == ["a", "b", "c", None]


def test_semi_join_keeps_only_listed_keys(spark):
    df = _df(spark)
    keys = spark.createDataFrame([("a",), ("c",)], "k string")
    got = Counter(tuple(r) for r in relational.keep_keys(df, keys, "k").collect())
    assert got == Counter(r for r in ROWS if r[0] in ("a", "c"))


def test_fill_filter_and_rename(spark):
    df = _df(spark)
    assert cleaning.fill_missing(df, ["n"]).where("n IS NULL").count() == 0
    assert cleaning.filter_equals(df, "k", "b").count() == 2
    assert cleaning.filter_equals(df, "k").count() == len(ROWS)
    assert cleaning.select_rename(df, {"k": "key", "n": "num"}).columns == ["key", "num"]
    assert cleaning.drop_missing(df, ["k", "v"]).count() == sum(1 for k, v, _ in ROWS if k and v)


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(2.675, 0, "SP"), (-2.5, 4, None)], "x double, d long, s string")
    rows = df.select(
        round_measure("x").alias("r"), round_measure("x", 0, half_even=True).alias("e"),
        scaled_ratio("x", "d", 10).alias("q"), equals_flag("s", "SP").alias("f"),
    ).collect()
    assert rows[0].r == 2.68 and rows[1].e == -2.0
    assert rows[0].q is None and rows[1].q == -6.25
    assert [r.f for r in rows] == [1, 0]


def test_joined_row_features_equal_the_literal_left_joins(spark):
    p = fixtures.prepared(spark)
    literal = relational.customer_activity(
        p.buyer_rows.select("customer_id"),
        p.order_facts.select("order_id", "customer_id", "order_purchase_timestamp"),
        p.cleaned_payments.select("order_id", "payment_value"),
    ).groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.coalesce(F.sum("payment_value"), F.lit(Decimal("0"))).alias("total_spent"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    fast = customers.customer_features(p.buyer_rows, p.order_facts, p.cleaned_payments)
    expected = {r.customer_id: (r.order_count, r.total_spent, r.last_purchase) for r in literal.collect()}
    got = {r.customer_id: (r.order_count, r.total_spent, r.last_purchase) for r in fast.collect()}
    assert got == expected


def test_order_payments_drops_unpaid_orders(spark):
    p = fixtures.prepared(spark)
    paid = {r.order_id for r in relational.order_payments(p.order_facts, p.cleaned_payments).collect()}
    assert paid == {"o1", "o2", "o6", "o7", "o8"}
