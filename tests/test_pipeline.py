"""The whole batch job and the dashboard refresh from its stored tables."""

from __future__ import annotations

from marketlens import jobs
from marketlens.operators import cleaning
from marketlens.plans import customers, dashboard, pipeline, reports
from marketlens.plans.prepared import Prepared
from tests.conftest import as_bag, scratch_dir


def test_batch_run_writes_every_table_and_feeds_the_dashboard(spark, sf0001, monkeypatch):
    p = Prepared.load(spark, sf0001)
    out = scratch_dir("batch-")
    manifest = {r.table_name: r.rows for r in pipeline.full_batch_run(spark, p, out).collect()}
    for name in ("cleaned_orders", "cleaned_customers", "cleaned_payments", "cleaned_order_items",
                 "rejected_orders", "user_clusters", "rfm_analysis", "sales_trends", "purchase_predictions",
                 "classification_report", "trend_fits", "region_analysis"):
        assert name in manifest
    assert manifest["cleaned_orders"] == p.cleaned_orders.count()
    assert manifest["cleaned_customers"] == manifest["user_clusters"] == manifest["rfm_analysis"]

    def run_again(*_args):
        raise AssertionError("the stored tables were not used")

    monkeypatch.setattr(pipeline, "full_batch_run", run_again)
    monkeypatch.setattr(pipeline, "store_results", run_again)
    panels = {r.panel: r.rows for r in jobs.dashboard_refresh(spark, sf0001, out_dir=out).collect()}
    assert panels["kpi_summary"] == 1 and panels["cluster_distribution"] == 3
    figures = jobs.dashboard_panels(spark, sf0001, "SP", out).collect()
    found = {(f.panel, f.item, f.month, f.measure): f.value for f in figures}
    assert len(found) == len(figures)
    assert found["kpi_summary", None, None, "total_orders"] == manifest["cleaned_orders"]
    assert sum(v for k, v in found.items() if k[0] == "segment_distribution") == manifest["rfm_analysis"]
    assert sum(v for k, v in found.items() if k[0] == "monthly_order_counts") == manifest["cleaned_orders"]
    assert [k[1] for k in found if k[0].startswith("region_sales")] == ["SP"]
    trends = {(r.customer_state, f"{r.year}-{r.month:02d}"): r.total_sales for r in jobs.ranked_state_trends(spark, sf0001).collect()}
    assert {k[1:3]: v for k, v in found.items() if k[0] == "ranked_state_trends" and k[3] == "total_sales"} == trends


def test_clean_and_export_overwrites_on_a_rerun(spark, sf0001):
    p = Prepared.load(spark, sf0001)
    out = scratch_dir("export-")
    pipeline.clean_and_export(p, out)
    paths = pipeline.clean_and_export(p, out)
    assert spark.read.parquet(paths["cleaned_orders"]).count() == p.cleaned_orders.count()
    assert as_bag(spark.read.parquet(paths["rejected_orders"]).collect()) == as_bag(p.rejected_orders.collect())


def test_quarantine_folders_hold_the_offending_rows(spark, sf0001):
    p = Prepared.load(spark, sf0001)
    out = scratch_dir("quarantine-")
    paths = pipeline.write_quarantine(p, out)
    assert len(paths) == 6
    orphans = spark.read.parquet(paths["orders_without_buyer"])
    assert orphans.join(p.raw.buyers, "customer_id", "left_semi").count() == 0


def test_command_line_runs_one_job(spark, sf0001):
    from marketlens.__main__ import main

    out = scratch_dir("cli-") + "/spend"
    assert main(["job", "spend_by_state", "--root", sf0001, "--out", out]) == 0
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(jobs.spend_by_state(spark, sf0001).collect())


def test_reports_on_bucketed_tables_do_not_shuffle_them(spark, sf0001):
    p = Prepared.load(spark, sf0001)
    orders, payments = (pipeline.bucketed(df, "order_id") for df in (p.cleaned_orders, p.cleaned_payments))
    joined = orders.hint("merge").join(payments, "order_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == p.cleaned_orders.join(p.cleaned_payments, "order_id").count()


def test_batch_run_stores_each_table_once_and_can_run_again(spark, sf0001, monkeypatch):
    out, paths, write = scratch_dir("batch-"), [], pipeline.write_buckets

    def watch(df, path, *rest, **options):
        paths.append(path)
        return write(df, path, *rest, **options)

    monkeypatch.setattr(pipeline, "write_buckets", watch)
    p = Prepared.load(spark, sf0001)
    first, again = (as_bag(pipeline.full_batch_run(spark, p, out).collect()) for _ in range(2))
    names = ["cleaned_orders", "cleaned_customers", "cleaned_payments", "customer_features"]
    assert paths == 2 * [f"{out}/{name}" for name in names]
    assert first == again
    assert as_bag(spark.read.parquet(f"{out}/cleaned_orders").collect()) == as_bag(p.cleaned_orders.collect())


def test_sales_by_place_from_stored_accounts_join_nothing(spark, sf0001):
    p = Prepared.load(spark, sf0001)
    o, pay, li, b = p.cleaned_orders, p.cleaned_payments, p.order_lines, p.buyer_rows
    accounts = customers.account_features(b, o, pay, customers.PLACE_COLUMNS, li)
    accounts = pipeline.bucketed(accounts, "customer_id", grouped=True)
    for report, tables in (
        (reports.spend_by_city, (o, pay, b)), (reports.spend_by_state, (o, pay, b)),
        (reports.region_sales, (o, li, b)), (reports.region_sales_for_state, (o, li, b)),
    ):
        quick = report(*tables, accounts=accounts)
        assert "Join" not in quick._jdf.queryExecution().optimizedPlan().toString()
        assert [tuple(r) for r in quick.collect()] == [tuple(r) for r in report(*tables).collect()]
    per_capita = (reports.region_per_capita(o, li, b, p.population, a).collect() for a in (None, accounts))
    assert next(per_capita) == next(per_capita)


def test_places_without_payments_or_lines_stay_out_of_stored_accounts(spark):
    # Made-up accounts: one without orders, one with an unpaid order, one with a line without a price.
    buyers = spark.createDataFrame([(c, c, "city " + c, c.upper()) for c in "abcd"],
                                   "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    orders = spark.sql("SELECT * FROM VALUES ('1', 'b'), ('2', 'c'), ('3', 'd') AS o(order_id, customer_id)").selectExpr(
        "*", "TIMESTAMP_NTZ '2018-01-01 00:00:00' AS order_purchase_timestamp")
    payments = spark.createDataFrame([("2", 5.0), ("2", 2.5)], "order_id string, payment_value double")
    lines = spark.createDataFrame([("1", 3.0), ("3", None)], "order_id string, price double")
    accounts = customers.account_features(buyers, orders, payments, customers.PLACE_COLUMNS, lines)
    for report, facts in ((reports.spend_by_state, payments), (reports.region_sales, lines)):
        rows = report(orders, facts, buyers, accounts=accounts).collect()
        assert rows == report(orders, facts, buyers).collect()
        assert [r.customer_state for r in rows] == (["C"] if facts is payments else ["B", "D"])


def test_only_rows_with_copies_are_shuffled_to_drop_them(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), (None, 0.0), (None, -0.0), ("n", float("nan")), ("n", float("nan")),
            ("x", None), ("x", None), ("x", None), ("y", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    copied = cleaning.copied_rows(df)
    assert copied.count() == 4
    assert as_bag(cleaning.distinct_rows(df, copied).collect()) == as_bag(df.dropDuplicates().collect())
    assert cleaning.distinct_rows(df, copied).count() == 6


def test_export_for_reports_keeps_the_rows_of_the_plain_export(spark, sf0001, monkeypatch):
    p = Prepared.load(spark, sf0001)

    def rows(df, _name):
        return as_bag(df.collect())

    plain = pipeline.export_tables(p, rows)
    assert pipeline.export_for_reports(p, rows) == plain
    monkeypatch.setattr(pipeline, "MOST_COPIED_LINES", -1)
    assert pipeline.export_for_reports(p, rows) == plain


def test_first_refresh_equals_a_later_one(spark, sf0001):
    out = scratch_dir("first-")
    stored = pipeline.store_results(spark, Prepared.load(spark, sf0001), out)
    for state in (None, "SP"):
        first, later = dashboard.panel_datasets(stored, state), dashboard.refresh_dashboard(spark, out, state)
        assert {k: as_bag(v.collect()) for k, v in first.items()} == {k: as_bag(v.collect()) for k, v in later.items()}
