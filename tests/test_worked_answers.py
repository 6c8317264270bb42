"""Scorecards, data-quality checks and state trends against answers worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.operators import quality
from marketlens.plans import customers, dashboard, reports
from tests import fixtures


def _joins(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_scorecard_counts_unpaid_orders_and_states_without_orders(spark):
    p = fixtures.prepared(spark)
    card = reports.state_scorecard(p.buyer_rows, p.order_facts, p.cleaned_payments, p.order_lines, p.population)
    assert [tuple(r)[:6] for r in card.collect()] == [
        ("AM", 1, 1, Decimal(1000), Decimal(950), None),
        ("MG", 1, 0, Decimal(0), Decimal(0), 1_000_000),
        ("RJ", 2, 1, Decimal(0), Decimal(70), 500_000),
        ("RS", 1, 1, Decimal(500), Decimal(0), None),
        ("SP", 2, 3, Decimal(11000), Decimal(990), 2_000_000),
    ]
    assert _joins(card) == 4  # payments, lines, buyers, population: the orders are read once


def test_customer_360_scores_each_account_from_its_own_row(spark):
    p = fixtures.prepared(spark)
    wide = customers.customer_360(
        customers.account_features(p.buyer_rows, p.order_facts, p.cleaned_payments, customers.PLACE_COLUMNS), p.config)
    found = {r.customer_id: tuple(r)[3:] for r in wide.collect()}
    assert found["c1"] == ("SP", 3, Decimal(10000), dt.datetime(2018, 12, 1, 10), 2018, 29, 5, "low_value", 1)
    assert found["c3"] == ("RJ", 1, Decimal(0), dt.datetime(2018, 12, 31), 2018, 0, 4, "low_value", 1)
    assert found["c4"] == ("AM", 3, Decimal(1000), dt.datetime(2018, 6, 1, 12), 2018, 212, 14, "high_value", 1)
    assert found["c5"] == ("MG", 0, Decimal(0), None, 0, 0, 3, "low_value", 0)
    assert _joins(wide) == 2


def test_integrity_checks_with_missing_and_repeated_keys(spark):
    buyers = spark.createDataFrame([("c1",), ("c1",), ("c2",)], "customer_id string")
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "gone"), ("o3", None)], "order_id string, customer_id string")
    payments = spark.createDataFrame([("o1",), ("o9",)], "order_id string")
    lines = spark.createDataFrame([("o1",), (None,)], "order_id string")
    counts = quality.referential_integrity_check(quality.integrity_offenders(buyers, orders, payments, lines))
    assert {r.check_name: r.rows for r in counts.collect()} == {
        "orders_without_buyer": 2, "payments_without_order": 1, "lines_without_order": 1,
        "buyers_without_order": 1, "orders_without_payment": 2, "orders_without_line": 2,
    }


def test_duplicates_tell_copies_from_conflicting_versions(spark):
    rows = [("a", "x"), ("a", "x"), ("a", None), ("b", None), ("b", None), (None, "z")]
    found = quality.export_duplicates(spark.createDataFrame(rows, "id string, v string"), "t", ["id"])
    assert tuple(found.first().asDict()[c] for c in ("rows", "distinct_rows", "distinct_keys", "conflicting_keys")) == (6, 4, 3, 1)


def test_status_transitions_skip_repeats_and_treat_a_missing_status_as_one(spark):
    day = [dt.datetime(2018, 1, d) for d in range(1, 6)]
    exports = [
        ("o1", day[0], "created"), ("o1", day[1], "paid"), ("o1", day[1], "paid"), ("o1", day[2], "paid"), ("o1", day[3], None),
        ("o2", day[0], "created"), ("o2", day[1], "paid"), ("o2", day[2], "created"), ("o2", day[3], "paid"),
        ("o3", day[0], None),
    ]
    moves = quality.order_status_transitions(
        spark.createDataFrame(exports, "order_id string, exported_at timestamp, order_status string"))
    assert [tuple(r) for r in moves.collect()] == [("created", "paid", 2, 3), ("paid", "created", 1, 1), ("paid", None, 1, 1)]


def test_state_trends_break_ties_by_name_and_drop_a_missing_state(spark):
    trends = spark.createDataFrame(
        [("B", 2017, 1, 1, Decimal(10), 3), ("A", 2017, 2, 2, Decimal(5), 2), ("A", 2017, 1, 1, Decimal(5), 1),
         ("C", 2017, 1, 1, Decimal(4), 9), (None, 2017, 1, 1, Decimal(100), 50)],
        "customer_state string, year int, month int, period int, total_sales decimal(20,2), order_count long")
    ranked = dashboard.ranked_state_trends(trends).collect()
    assert [(r.customer_state, r.month, r.state_total, r.state_rank) for r in ranked] == [
        ("A", 1, 10, 1), ("A", 2, 10, 1), ("B", 1, 10, 2), ("C", 1, 4, 3)]
    assert [r.customer_state for r in dashboard.top_state_sales_trends(trends, 2).collect()] == ["A", "A", "B"]
    assert [(r.customer_state, r.order_count) for r in dashboard.most_active_state_trends(trends, 2).collect()] == [
        ("A", 1), ("A", 2), ("B", 3)]
