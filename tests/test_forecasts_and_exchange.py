"""Late-delivery scores, sales forecasts, order history, CSV exchange and recommendations beyond their reference SQL."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import models, orders, pipeline
from marketlens.plans.prepared import Prepared
from marketlens.sources.files import read_csv_table, write_table
from tests.conftest import as_bag, scratch_dir

START = "2018-05-01 00:00:00"


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return Prepared.load(spark, sf001)


def test_late_scores_beat_the_overall_share(spark, sf001):
    rows = jobs.late_delivery_scores(spark, sf001).toPandas()
    assert rows.order_id.is_unique and rows.score.between(0, 1).all()
    known = jobs.clean_and_export(spark, sf001).where(
        (F.col("order_purchase_timestamp") < START) & (F.col("order_delivered_customer_date") < START)
    ).select("order_id").toPandas().merge(rows, on="order_id")
    test = rows[rows.is_test & rows.was_late.notna()]
    error = ((test.score - test.was_late) ** 2).mean()
    assert len(test) >= 500 and error <= 0.9 * ((known.was_late.mean() - test.was_late) ** 2).mean()


def test_a_late_score_uses_only_what_was_known_at_the_purchase(prepared):
    before = models.promised_orders(prepared.cleaned_orders, prepared.order_lines, prepared.buyer_rows, START)
    test = F.col("order_purchase_timestamp") >= START
    changed = prepared.cleaned_orders.withColumns({
        "order_delivered_customer_date": F.when(~test, F.col("order_delivered_customer_date")),
        "order_status": F.when(test, "lost").otherwise(F.col("order_status")),
    })
    after = models.promised_orders(changed, prepared.order_lines, prepared.buyer_rows, START)
    scores = [{r.order_id: r.score for r in models.late_delivery_scores(df).where("is_test").collect()} for df in (before, after)]
    assert scores[0].keys() == scores[1].keys()
    assert all(abs(scores[0][key] - scores[1][key]) < 1e-6 for key in scores[0])
    assert {r.score for r in models.late_delivery_scores(before.where("is_test")).collect()} == {0.0}


def test_forecasts_look_only_back(spark, sf001):
    trends = jobs.state_monthly_sales(spark, sf001).persist()
    found = models.state_sales_forecast(trends).toPandas()
    later = models.state_sales_forecast(trends.where("period < 2018 * 12 + 6")).toPandas()
    assert (found.forecast - later.forecast).abs().max() < 1e-9 and later.actual.isna().all()
    assert (found.forecast >= 0).all() and set(found.month) == {"2018-06", "2018-07", "2018-08"}
    sales = {(r.customer_state, r.period): float(r.total_sales) for r in trends.collect()}
    actual = [sales.get((s, 2018 * 12 + int(m[5:])), 0) for s, m in zip(found.customer_state, found.month)]
    assert found.actual.astype(float).tolist() == pytest.approx(actual)
    last = [sales.get((s, 2018 * 12 + 5), 0) for s in found.customer_state]
    error = (found.forecast - actual).abs().sum()
    assert error <= 1.05 * (pd.Series(last) - actual).abs().sum()
    trends.unpersist()


def test_a_forecast_worked_out_by_hand(spark):
    # Made-up sales: the country sold 300 + 600 + 300 in the last three months and 2,000 in twelve, half of it in A.
    rows = [("A", 24218 - 8, 800), ("A", 24218, 0), ("A", 24221, 200), ("B", 24219, 300), ("B", 24220, 600), ("B", 24221, 100),
            ("A", 24222, 50), ("C", 24100, 9), ("D", 24222, 7), (None, 24221, 999)]
    trends = spark.createDataFrame(rows, "customer_state string, period int, total_sales int")
    found = {(r.customer_state, r.month): (r.forecast, r.actual) for r in models.state_sales_forecast(trends).collect()}
    assert found[("A", "2018-06")] == (pytest.approx(200), 50) and found[("B", "2018-06")] == (pytest.approx(200), 0)
    assert found[("C", "2018-06")] == (0, 0) and found[("A", "2018-07")][1] is None
    assert {state for state, _ in found} == {"A", "B", "C"}


def test_order_history_takes_batches_in_any_order(spark, sf001):
    work = scratch_dir("history-")
    exports = spark.read.parquet(f"{sf001}/purchase_orders.parquet")
    middle = exports.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    for name, part in (("late", exports.where(F.col("exported_at") > middle)), ("early", exports.where(F.col("exported_at") <= middle))):
        part.write.parquet(f"{work}/{name}/purchase_orders.parquet")
        history = jobs.order_history(spark, f"{work}/{name}", f"{work}/out")
    expected = as_bag(jobs.order_history(spark, sf001).collect())
    assert as_bag(history.collect()) == expected
    history = jobs.order_history(spark, f"{work}/late", f"{work}/out")
    assert as_bag(history.collect()) == expected
    current = jobs.current_orders_upsert(spark, sf001)
    columns = [c for c in current.columns if c != "exported_at"]
    assert as_bag(history.where("is_current").select(columns).collect()) == as_bag(current.select(columns).collect())


def test_every_exchanged_table_comes_back_unchanged(spark, prepared):
    back = pipeline.exchange_as_csv(prepared, scratch_dir("csv-"))
    for name, df in (("cleaned_customers", prepared.buyer_rows), ("cleaned_payments", prepared.cleaned_payments),
                     ("cleaned_order_items", prepared.order_lines)):
        assert back[name].dtypes == df.dtypes
        assert as_bag(back[name].collect()) == as_bag(df.collect())


def test_odd_texts_survive_the_csv_exchange(spark):
    texts = [None, "", "NA", "null", " lead", "trail ", "a,b", 'say "hi"', "back\\slash", "\\", '"', "line\nbreak", "cr\rlf\r\nend",
             "\r", "été 東京 🙂", "\ttab", "00123", ",", "\n", '""', "'", '\\"']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    folder = f"{scratch_dir('csv-')}/texts"
    write_table(df, folder, "csv")
    back = read_csv_table(spark, folder, df.schema, bad_records="record")
    assert {r.id: (r.text, r.record) for r in back.collect()} == {i: (text, None) for i, text in enumerate(texts)}


def test_records_that_do_not_fit_go_to_the_quarantine(spark):
    # Made-up files: their columns stand in different orders, and some records lack a field or hold the wrong type.
    folder = scratch_dir("csv-")
    os.makedirs(f"{folder}/in")
    for name, text in (("a.csv", 'id,price\n1,2.50\nx,3\n4\n'), ("b.csv", '﻿price,id\n7.25,5\n1,2,3\n')):
        with open(f"{folder}/in/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    schema = spark.createDataFrame([], "id int, price decimal(10,2)").schema
    rows = pipeline.read_exchanged(spark, f"{folder}/in", schema, f"{folder}/bad")
    assert sorted((r.id, float(r.price)) for r in rows.collect()) == [(1, 2.5), (5, 7.25)]
    assert sorted(r.record.strip() for r in spark.read.parquet(f"{folder}/bad").collect()) == ["1,2,3", "4", "x,3"]


def test_recommendations_for_people_with_the_same_products(spark):
    # Made-up baskets: "solo" and "twin" own the same product, "all" owns every product.
    baskets = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "a"), ("3", "c"), ("4", "a"), ("4", "b"), ("4", "c")],
                                    "order_id string, product_id string")
    owned = spark.createDataFrame([("solo", "a"), ("twin", "a"), ("all", "a"), ("all", "b"), ("all", "c")],
                                  "customer_unique_id string, product_id string")
    counts = orders.orders_per_product(baskets)
    found = orders.product_recommendations(owned, orders.equal_tastes(owned), orders.products_bought_together(baskets, counts), counts)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("solo", 1, "b", 2), ("solo", 2, "c", 1), ("twin", 1, "b", 2), ("twin", 2, "c", 1)]


def test_popular_products_are_scored_once_for_all_their_buyers(spark):
    # Made-up baskets: two products were sold with most of the others, which 60 persons own in different mixtures.
    sets = [{"hub", f"p{i:02}"} for i in range(60)] + [{"top", f"p{i:02}"} for i in range(0, 60, 2)]
    sets += [{f"p{i:02}", f"p{i * 7 % 60:02}", f"p{i * 11 % 60:02}"} for i in range(0, 60, 5)] + [{"hub", "top"}] * 3
    mine = {f"person{i:02}": {"hub", f"p{i:02}"} | ({"top"} if i % 3 else set()) for i in range(60)} | {"new": {"p07", "p35"}}
    baskets = spark.createDataFrame([(str(i), x) for i, bought in enumerate(sets) for x in bought], "order_id string, product_id string")
    owned = spark.createDataFrame([(who, x) for who, bought in mine.items() for x in bought],
                                  "customer_unique_id string, product_id string")
    counts, tastes = orders.orders_per_product(baskets), orders.equal_tastes(owned)
    pairs = orders.products_bought_together(baskets, counts)
    found = orders.product_recommendations(owned, tastes, pairs, counts, many=20)

    expected = []
    for who, bought in mine.items():
        ranked = sorted((-sum(len({x, y} & b) == 2 for x in bought for b in sets), -sum(y in b for b in sets), y)
                        for y in set().union(*sets) - bought)
        expected += [(who, place, y, -score) for place, (score, _, y) in enumerate(ranked[:5], 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    sizes = owned.join(tastes, "customer_unique_id").select("like", "product_id", "n")
    assert orders.scored_products(sizes, pairs, counts, 5, many=20).count() < 61 * 20  # not 60 persons by 60 partners
