"""Cleaning, reports and RFM scoring on hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.config import DEFAULT_CONFIG
from marketlens.plans import customers, reports
from tests import fixtures


def test_cleaning_keeps_orders_on_both_bounds_and_drops_the_rest(spark):
    p = fixtures.prepared(spark)
    kept = {r.order_id for r in p.cleaned_orders.collect()}
    assert kept == {"o1", "o2", "o3", "o6", "o7", "o8"}
    reasons = {r.order_id: r.reason for r in p.rejected_orders.collect()}
    assert reasons == {"o4": "out_of_range", "o5": "unparseable_purchase_time"}


def test_calendar_columns_use_monday_zero(spark):
    row = fixtures.prepared(spark).cleaned_orders.where("order_id = 'o1'").first()
    assert (row.year, row.month, row.day, row.hour, row.weekday) == (2018, 12, 1, 10, 5)


def test_payment_cleaning_drops_zero_amounts_and_instalments(spark):
    payments = fixtures.prepared(spark).cleaned_payments
    assert payments.count() == 9
    assert payments.where("order_id = 'o3'").count() == 0


def test_payment_cleaning_rejects_nan_null_and_copies(spark):
    rows = fixtures.PAYMENTS + [
        ("o9", 1, "credit_card", 1, float("nan")),
        ("o9", 2, "credit_card", None, 10.0),
        ("o9", 3, "credit_card", 1, None),
        ("o9", 4, "credit_card", 1, -5.0),
        ("o1", 1, "credit_card", 3, 60.00),
    ]
    assert fixtures.prepared(spark, payments=rows).cleaned_payments.count() == 9


def test_spend_by_state_counts_cancelled_orders(spark):
    p = fixtures.prepared(spark)
    rows = reports.spend_by_state(p.order_facts, p.cleaned_payments, p.buyer_rows).collect()
    assert [(r.customer_state, r.gml_state) for r in rows] == [
        ("SP", Decimal("11000.00")), ("AM", Decimal("1000.00")), ("RS", Decimal("500.00")),
    ]


def test_payment_mix_counts_payments_of_removed_orders(spark):
    rows = reports.payment_mix(fixtures.prepared(spark).cleaned_payments).collect()
    assert [(r.payment_type, r.cnt) for r in rows] == [("credit_card", 4), ("voucher", 3), ("boleto", 2)]
    assert abs(sum(r.pct for r in rows) - 100.0) < 1e-9


def test_sales_per_capita_is_per_million_and_drops_unknown_states(spark):
    p = fixtures.prepared(spark)
    rows = reports.region_per_capita(p.order_facts, p.order_lines, p.buyer_rows, p.population).collect()
    assert [(r.state, r.sales_per_capita) for r in rows] == [("SP", 495.0), ("RJ", 140.0)]


def test_kpi_summary_counts_items_of_removed_orders(spark):
    p = fixtures.prepared(spark)
    row = reports.kpi_summary(p.order_facts, p.order_lines, p.buyer_rows).first()
    assert (row.total_orders, row.total_sales, row.total_customers) == (6, Decimal("2035.00"), 7)
    cards = reports.kpi_cards(reports.kpi_summary(p.order_facts, p.order_lines, p.buyer_rows)).first()
    assert (cards.orders_text, cards.sales_text, cards.customers_text) == ("6", "R$2,035.00", "7")


EXPECTED_RFM = {
    "c1": (29, 3, Decimal("10000.00"), 1, 4, 0, 5, "low_value"),
    "c2": (365, 1, Decimal("1000.00"), 0, 2, 5, 7, "general_value"),
    "c3": (0, 1, Decimal("0.00"), 1, 2, 1, 4, "low_value"),
    "c4": (212, 3, Decimal("1000.00"), 5, 4, 5, 14, "high_value"),
    "c5": (0, 0, Decimal("0.00"), 1, 1, 1, 3, "low_value"),
    "c6": (0, 0, Decimal("0.00"), 1, 1, 1, 3, "low_value"),
    "c7": (90, 1, Decimal("500.00"), 4, 2, 4, 10, "potential_high_value"),
}


def _rfm(spark, config=DEFAULT_CONFIG):
    p = fixtures.prepared(spark, config=config)
    features = customers.account_features(p.buyer_rows, p.order_facts, p.cleaned_payments)
    return {r.customer_id: r for r in customers.rfm_analysis(features, config).collect()}


def test_rfm_analysis_reproduces_the_historical_scores(spark):
    rows = _rfm(spark)
    got = {
        c: (r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.rfm_score, r.customer_segment)
        for c, r in rows.items()
    }
    assert got == EXPECTED_RFM
    assert rows["c5"].last_purchase_date is None
    assert rows["c1"].last_purchase_date == dt.datetime(2018, 12, 1, 10, 0)


def test_rfm_recent_first_reverses_recency_and_zeroes_order_less_accounts(spark):
    rows = _rfm(spark, DEFAULT_CONFIG.with_options(recent_is_best=True))
    assert rows["c1"].r_score == 5
    assert rows["c4"].r_score == 1
    assert rows["c2"].r_score == 0
    assert rows["c5"].r_score == 0 and rows["c6"].r_score == 0
    assert rows["c3"].r_score == 5
    for r in rows.values():
        assert r.rfm_score == r.r_score + r.f_score + r.m_score


def test_rfm_distinct_orders_never_exceeds_joined_rows(spark):
    joined = _rfm(spark)
    distinct = _rfm(spark, DEFAULT_CONFIG.with_options(distinct_orders=True))
    assert distinct["c1"].frequency == 2 and distinct["c4"].frequency == 1
    for c in joined:
        assert distinct[c].frequency <= joined[c].frequency


def test_latest_export_wins_whatever_the_row_order(spark):
    late = dt.datetime(2019, 3, 1)
    rows = fixtures.order_rows() + [("o2", "c2", "delivered", "2017-12-31 00:00:00", None, None, None, None, late)]
    for ordered in (rows, list(reversed(rows))):
        p = fixtures.prepared(spark, orders=ordered)
        status = {r.order_id: r.order_status for r in p.current_orders.collect()}
        assert status["o2"] == "delivered" and len(status) == 8


def test_buyer_dimension_keeps_least_row_with_nulls_last(spark):
    rows = fixtures.BUYERS + [
        ("c1", "u1", "01001", "sao paulo", None),
        ("c1", "u1", "01001", "Sao Paulo", "SP"),
        ("c2", "u2", "13001", "campinas", "SP"),
    ]
    buyers = {r.customer_id: r for r in fixtures.prepared(spark, buyers=rows).buyer_rows.collect()}
    assert len(buyers) == 7
    assert buyers["c1"].customer_state == "SP" and buyers["c1"].customer_city == "Sao Paulo"


def test_state_selector_matches_the_exact_text(spark):
    p = fixtures.prepared(spark)
    chosen = reports.region_sales_for_state(p.order_facts, p.order_lines, p.buyer_rows, "SP").collect()
    assert [(r.customer_state, r.sales) for r in chosen] == [("SP", Decimal("990.00"))]
    assert reports.region_sales_for_state(p.order_facts, p.order_lines, p.buyer_rows, "sp").count() == 0
    assert reports.region_sales_for_state(p.order_facts, p.order_lines, p.buyer_rows, "MG").count() == 0
