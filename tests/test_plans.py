"""Physical plans: pruned scans, no row-at-a-time Python, no cross joins, and
results that do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import reports
from marketlens.plans.prepared import Prepared
from tests.conftest import as_bag


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


REPORTS = [
    "spend_by_state", "spend_by_city", "state_monthly_sales", "orders_by_weekday", "weekday_hour_grid",
    "region_per_capita", "customer_features", "rfm_analysis", "state_scorecard", "kpi_summary",
    "top_products_by_price", "payment_mix", "referential_integrity_check",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_in_the_jvm_without_cross_joins(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_order_scan_reads_only_the_columns_reports_use(spark, sf001):
    plan = _plan(jobs.spend_by_state(spark, sf001))
    blocks = [b for b in plan.split("\n\n") if "purchase_orders.parquet" in b and "ReadSchema" in b]
    assert blocks and all("order_approved_at" not in b for b in blocks)
    assert all("customer_id:string" in b for b in blocks)


def test_text_folding_runs_on_distinct_names_only(spark, sf001):
    df = jobs.customers_by_city_folded(spark, sf001)
    plan = _plan(df)
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    p = Prepared.load(spark, sf001)
    shuffled = Prepared.from_frames(
        spark,
        p.raw.buyers.repartition(7).orderBy(F.rand(1)),
        p.raw.purchase_orders.repartition(5),
        p.raw.order_payments.repartition(3).orderBy(F.rand(2)),
        p.raw.order_lines.repartition(9),
        p.raw.state_population,
    )
    for build in (
        lambda q: reports.spend_by_state(q.order_facts, q.cleaned_payments, q.buyer_rows),
        lambda q: reports.state_monthly_sales(q.order_facts, q.cleaned_payments, q.buyer_rows),
        lambda q: reports.top_products_by_price(q.order_lines),
        lambda q: q.buyer_rows,
        lambda q: q.current_orders,
    ):
        assert as_bag(build(p).collect()) == as_bag(build(shuffled).collect())


def test_totals_agree_across_reports(spark, sf001):
    weekday = sum(r.total_sales for r in jobs.sales_by_weekday(spark, sf001).collect())
    hour = sum(r.total_sales for r in jobs.sales_by_hour(spark, sf001).collect())
    grid = jobs.weekday_hour_grid(spark, sf001).collect()
    assert weekday == hour == sum(r.total_sales for r in grid)
    orders = sum(r.order_count for r in jobs.orders_by_weekday(spark, sf001).collect())
    assert orders == sum(r.order_count for r in jobs.orders_by_hour(spark, sf001).collect())
    state = jobs.spend_by_state(spark, sf001).collect()
    trends = jobs.state_monthly_sales(spark, sf001).groupBy("customer_state").agg(F.sum("total_sales").alias("t"))
    assert as_bag([(r.customer_state, r.gml_state) for r in state]) == as_bag(trends.collect())
    segments = jobs.segment_distribution(spark, sf001).collect()
    assert sum(r.customers for r in segments) == jobs.buyer_dimension(spark, sf001).count()
    monthly = sum(r.order_count for r in jobs.monthly_order_counts(spark, sf001).collect())
    assert monthly == sum(r.cnt for r in jobs.orders_by_status(spark, sf001).collect())
    cleaned = jobs.clean_and_export(spark, sf001).count()
    rejected = jobs.rejected_orders(spark, sf001).count()
    assert cleaned + rejected == jobs.current_orders_upsert(spark, sf001).count() == monthly + rejected


def test_approximate_counts_are_within_five_percent(spark, sf001):
    approx = {r.customer_state: r.approx_user_count for r in jobs.approx_customers_by_state(spark, sf001).collect()}
    raw = Prepared.load(spark, sf001).raw.buyers
    exact = {r.customer_state: r.n for r in raw.groupBy("customer_state").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
    months = {r.month: r.approx_buyers for r in jobs.approx_monthly_active_buyers(spark, sf001).collect()}
    orders = Prepared.load(spark, sf001).order_facts
    exact_m = {r.m: r.n for r in orders.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(months) == set(exact_m)
    assert all(abs(months[m] - exact_m[m]) <= 0.05 * exact_m[m] for m in exact_m)


def test_approximate_quantiles_rank_within_one_percent(spark, sf001):
    rows = jobs.approx_monetary_quantiles(spark, sf001).collect()
    values = sorted(float(r.monetary) for r in jobs.rfm_metrics(spark, sf001).where("frequency > 0").collect())
    n = len(values)
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any((r.p - 0.01) * n <= k <= (r.p + 0.01) * n for k in ranks)


def test_a_hot_account_is_reduced_before_the_shuffle(spark):
    # Made-up tables in which one account holds a third of all orders.
    import datetime as dt

    from marketlens.plans import customers
    from tests import fixtures

    orders, payments = [], []
    for i in range(300):
        account = "hot" if i % 3 == 0 else f"c{i}"
        orders.append((f"o{i}", account, "delivered", f"2018-0{1 + i % 9}-1{i % 10} 10:00:00",
                       None, None, None, None, dt.datetime(2019, 1, 1)))
        payments.append((f"o{i}", 1, "credit_card", 1, 10.0 + i))
    buyers = [("hot", "u", "01001", "sao paulo", "SP")] + [
        (f"c{i}", f"u{i}", "01001", "campinas", "SP") for i in range(300) if i % 3
    ]
    p = fixtures.prepared(spark, orders=orders, payments=payments, buyers=buyers, lines=[])
    features = customers.customer_features(p.buyer_rows, p.order_facts, p.cleaned_payments)
    hot = features.where("customer_id = 'hot'").first()
    assert hot.order_count == 100
    assert float(hot.total_spent) == sum(10.0 + i for i in range(0, 300, 3))
    plan = _plan(features)
    head = plan.split("\n\n")[0]
    assert "HashAggregate" in head
    partial = [b for b in plan.split("\n\n") if "Keys [1]: [customer_id" in b and "partial_" in b]
    assert partial, "per-account sums must start with a map-side partial aggregate"
