"""Model properties: scaling, clustering laws, classifier optimality, splits and trend lines."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.config import DEFAULT_CONFIG
from marketlens.plans import models
from marketlens.plans.prepared import Prepared


def test_standardize_uses_population_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    rows = models.standardize(df, ["a", "b"]).orderBy("a").collect()
    assert [round(r.z_a, 4) for r in rows] == [-1.2247, 0.0, 1.2247]
    assert [r.z_b for r in rows] == [0.0, 0.0, 0.0]


def _features(spark, groups, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for g, (orders, spent, n) in enumerate(groups):
        for i in range(n):
            rows.append((f"g{g}-{i}", int(orders + rng.integers(0, 2)), float(round(spent + rng.normal(0, spent * 0.02), 2))))
    return spark.createDataFrame(rows, "customer_id string, order_count long, total_spent double").withColumn(
        "total_spent", F.col("total_spent").cast("decimal(38,2)")
    )


def test_kmeans_recovers_planted_groups_numbered_by_spend(spark):
    features = _features(spark, [(20, 5000.0, 30), (1, 10.0, 200), (5, 500.0, 80)])
    clusters = {r.customer_id: r.cluster for r in models.user_segmentation(features).collect()}
    by_group = {}
    for cid, c in clusters.items():
        by_group.setdefault(cid.split("-")[0], set()).add(c)
    assert by_group == {"g1": {0}, "g2": {1}, "g0": {2}}


def test_kmeans_laws_hold_on_real_accounts(spark, sf001):
    features = jobs.customer_features(spark, sf001)
    clusters = models.user_segmentation(features)
    z = models.standardized_features(features)
    rows = clusters.join(z, "customer_id").collect()
    pts = np.array([[r.z_order_count, r.z_total_spent] for r in rows])
    labels = np.array([r.cluster for r in rows])
    ks = sorted(set(labels))
    assert ks == [0, 1, 2]
    centres = np.array([pts[labels == k].mean(axis=0) for k in ks])
    dist = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = dist.argmin(axis=1)
    assert (dist[np.arange(len(pts)), labels] <= dist[np.arange(len(pts)), nearest] + 1e-9).all()
    spent = [float(np.mean([float(r.total_spent) for r, lab in zip(rows, labels) if lab == k])) for k in ks]
    assert spent == sorted(spent)
    assert clusters.count() == features.count()


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    features = spark.createDataFrame(
        [(f"a{i}", 1, 10.0) for i in range(5)] + [(f"b{i}", 3, 90.0) for i in range(5)],
        "customer_id string, order_count long, total_spent double",
    )
    clusters = models.user_segmentation(features).collect()
    assert len({r.cluster for r in clusters}) == 2


def _objective(b, w, x, y):
    m = b + x @ w
    return float(np.sum(np.logaddexp(0.0, m) - y * m) + 0.5 * w @ w)


def _newton(x, y, iters=100):
    xb = np.hstack([np.ones((len(x), 1)), x])
    theta = np.zeros(xb.shape[1])
    reg = np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xb @ theta)))
        grad = xb.T @ (p - y) + reg @ theta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_classifier_reaches_the_penalised_log_loss_minimum(spark, sf001):
    p = Prepared.load(spark, sf001)
    features = jobs.customer_features(spark, sf001)
    split = models.customer_holdout_split(p.buyer_rows)
    data = models.with_feature_vector(
        features.join(split, "customer_id").withColumn(
            "purchased_2018", (F.col("last_purchase_year") == 2018).cast("int")
        )
    )
    train = data.where(~F.col("is_test"))
    model = models.fit_purchase_model(train, "purchased_2018")
    rows = train.select("order_count", "total_spent_d", "purchased_2018").collect()
    x = np.array([[r.order_count, r.total_spent_d] for r in rows], dtype=float)
    y = np.array([r.purchased_2018 for r in rows], dtype=float)
    fitted = _objective(model.intercept, np.array(model.coefficients.toArray()), x, y)
    theta = _newton(x, y)
    best = _objective(theta[0], theta[1:], x, y)
    assert fitted <= best * (1 + 1e-6) + 1e-9


def test_classification_report_counts_zero_over_zero_as_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1), (0, 1)], "y int, prediction int")
    rows = {r.label: r for r in models.classification_report(df, "y").collect()}
    assert (rows["1"].precision, rows["1"].recall, rows["1"].support) == (0.5, 1.0, 2)
    assert (rows["0"].precision, rows["0"].recall, rows["0"].f1, rows["0"].support) == (0.0, 0.0, 0.0, 2)
    assert rows["accuracy"].f1 == 0.5 and rows["accuracy"].precision is None and rows["accuracy"].support == 4
    assert math.isclose(rows["macro avg"].f1, (2 / 3) / 2)
    assert math.isclose(rows["weighted avg"].precision, 0.25)


def test_holdout_split_is_reproducible_and_near_the_fraction(spark, data_dir):
    buyers = Prepared.load(spark, f"{data_dir}/sf0.1").buyer_rows
    a = models.customer_holdout_split(buyers)
    b = models.customer_holdout_split(buyers.repartition(13).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("is_test").count() / a.count()
    assert abs(share - 0.2) < 0.01


def _trends(spark, months_per_state):
    rows = []
    for state, n in months_per_state.items():
        for i in range(n):
            period = 2017 * 12 + 1 + i
            rows.append((state, 2017 + i // 12, 1 + i % 12, 1, 10.0 * period + 5, period))
    return spark.createDataFrame(
        rows, "customer_state string, year int, month int, order_count long, total_sales double, period int"
    ).withColumn("total_sales", F.col("total_sales").cast("decimal(38,2)"))


def test_month_split_takes_ceil_of_a_fifth_per_state(spark):
    trends = _trends(spark, {"AA": 2, "BB": 3, "CC": 10, "DD": 11})
    split = models.state_month_holdout_split(trends)
    counts = {r.customer_state: (r.n, r.t) for r in split.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    assert counts == {"BB": (3, 1), "CC": (10, 2), "DD": (11, 3)}


def test_trend_lines_fit_exact_lines_and_score_held_out_months(spark):
    trends = _trends(spark, {"AA": 2, "BB": 3, "CC": 10})
    fits = {r.customer_state: r for r in models.sales_trend_prediction(
        trends, models.state_month_holdout_split(trends)).collect()}
    assert set(fits) == {"BB", "CC"}
    assert fits["BB"].n_test == 1 and fits["BB"].r2 is None
    assert fits["CC"].n_test == 2 and fits["CC"].r2 == pytest.approx(1.0)
    for f in fits.values():
        assert f.slope == pytest.approx(10.0) and f.mse == pytest.approx(0.0, abs=1e-6)
        assert f.test_periods == sorted(f.test_periods)


def test_purchase_predictions_cover_every_account(spark, sf001):
    preds = jobs.purchase_prediction(spark, sf001)
    assert preds.count() == Prepared.load(spark, sf001).buyer_rows.count()
    assert set(r.prediction for r in preds.select("prediction").distinct().collect()) <= {0, 1}
    label = f"purchased_{DEFAULT_CONFIG.target_year}"
    assert preds.where((F.col(label) == 1) != (F.col("last_purchase_year") == 2018)).count() == 0


def test_cluster_panels_equal_counts_and_means_of_the_assignment(spark, sf001):
    clusters = models.user_segmentation(jobs.customer_features(spark, sf001)).persist()
    rows = clusters.collect()
    dist = [(r.cluster, r.customers) for r in models.cluster_distribution(clusters).collect()]
    sizes = {}
    for r in rows:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert dist == sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0]))
    for r in models.cluster_profile(clusters).collect():
        members = [m for m in rows if m.cluster == r.cluster]
        assert r.customers == len(members)
        assert r.avg_order_count == pytest.approx(round(sum(m.order_count for m in members) / len(members), 2))
        assert r.avg_total_spent == pytest.approx(
            round(float(sum(m.total_spent for m in members)) / len(members), 2), abs=0.011
        )


def test_classification_report_matches_a_recount_of_test_predictions(spark, sf001):
    p = Prepared.load(spark, sf001)
    scored = models.purchase_prediction(
        jobs.customer_features(spark, sf001), models.customer_holdout_split(p.buyer_rows)
    )
    test_rows = [(r.purchased_2018, r.prediction) for r in scored.where("is_test").collect()]
    report = {r.label: r for r in models.classification_report(scored.where("is_test"), "purchased_2018").collect()}
    for cls in (0, 1):
        tp = sum(1 for y, yhat in test_rows if y == cls and yhat == cls)
        predicted = sum(1 for _, yhat in test_rows if yhat == cls)
        actual = sum(1 for y, _ in test_rows if y == cls)
        assert report[str(cls)].precision == pytest.approx(tp / predicted if predicted else 0.0)
        assert report[str(cls)].recall == pytest.approx(tp / actual if actual else 0.0)
        assert report[str(cls)].support == actual
    correct = sum(1 for y, yhat in test_rows if y == yhat)
    assert report["accuracy"].f1 == pytest.approx(correct / len(test_rows))
    assert report["weighted avg"].support == len(test_rows)


def test_trend_lines_match_numpy_least_squares_on_real_months(spark, sf001):
    trends = jobs.state_monthly_sales(spark, sf001)
    split = models.state_month_holdout_split(trends)
    counts = split.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")
    ).collect()
    assert all(r.t == math.ceil(0.2 * r.n - 1e-9) for r in counts)
    again = models.state_month_holdout_split(trends.repartition(5))
    assert split.exceptAll(again).count() == 0
    fits = {r.customer_state: r for r in models.sales_trend_prediction(trends, split).collect()}
    data = trends.join(split, ["customer_state", "year", "month", "period"]).collect()
    for state, fit in fits.items():
        rows = [r for r in data if r.customer_state == state]
        train = [(r.period, float(r.total_sales)) for r in rows if not r.is_test]
        test = [(r.period, float(r.total_sales)) for r in rows if r.is_test]
        slope, intercept = np.polyfit([x for x, _ in train], [y for _, y in train], 1)
        assert fit.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert fit.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-3)
        err = [y - (fit.intercept + fit.slope * x) for x, y in test]
        assert fit.mse == pytest.approx(sum(e * e for e in err) / len(err), rel=1e-6)
        assert fit.test_periods == sorted(x for x, _ in test)
        if len(test) < 2:
            assert fit.r2 is None
        else:
            mean = sum(y for _, y in test) / len(test)
            ss_tot = sum((y - mean) ** 2 for _, y in test)
            expected = (1.0 if sum(e * e for e in err) == 0 else 0.0) if ss_tot == 0 else 1 - sum(e * e for e in err) / ss_tot
            assert fit.r2 == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_constant_columns_and_months_have_no_spread(spark):
    for value, parts in ((0.10, 13), (1000.07, 7)):
        rows = spark.range(1000).selectExpr(f"{value}D AS x", f"{value}D + 1e-15D AS p", "'SP' AS s").repartition(parts)
        assert {r.z_x for r in models.standardize(rows, ["x"]).collect()} == {0.0}
        assert models.regression_metrics(rows, "x", "p", "s").first().r2 == 1.0
