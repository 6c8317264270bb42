"""Models over the account features and the state trend table.

- Customer clustering: k-means on standardised (joined order count, total paid).
- Purchase classifier: logistic regression of "last purchase in the target
  year" on the two unscaled features. The features include the target year's
  purchases, so the model describes rather than forecasts.
- Sales trend lines: one least-squares line of monthly payment sales against
  the month index per state, scored on held-out months.

Fitting runs on Spark MLlib or as grouped aggregates; only fitted
coefficients and one-row summary statistics reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.functions.scalar import equals_flag, month_of_index, rounded_mean
from marketlens.operators.relational import keep_groups_min_size, order_payment_totals, value_counts
from marketlens.schemas import MONEY_SUM

HASH_BUCKETS = 1_000_000


def standardize(df: DataFrame, cols, prefix: str = "z_") -> DataFrame:
    """Z-scores with the population standard deviation; a constant column gives 0.

    Means and deviations come from one global aggregate (a single row of
    statistics, fetched to the driver) and are applied as literals, so the
    data is never gathered or cross-joined.
    """
    cols = list(cols)
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
        *[(F.min(c) == F.max(c)).alias(f"same_{c}") for c in cols],
    ).first()
    out = {}
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or stats[f"same_{c}"] or not sd or math.isnan(sd):
            out[f"{prefix}{c}"] = F.lit(0.0)
        else:
            out[f"{prefix}{c}"] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)


def standardized_features(features: DataFrame) -> DataFrame:
    """Z-scores of each account's joined order count and total paid."""
    return standardize(features, ["order_count", "total_spent"]).select(
        "customer_id", "z_order_count", "z_total_spent"
    )


def user_segmentation(features: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cluster accounts by standardised order count and total paid with k-means.

    MLlib k-means (k-means|| start, seeded) runs Lloyd iterations until the
    centres stop moving or ``kmeans_max_iter`` is reached, so each centre is
    the mean of its members and each account sits with its nearest centre.
    Cluster numbers are then made stable: 0, 1, 2 by ascending mean total
    paid of the members.
    """
    z = standardize(features, ["order_count", "total_spent"])
    points = VectorAssembler(inputCols=["z_order_count", "z_total_spent"], outputCol="features").transform(z)
    model = KMeans(
        k=config.clusters,
        seed=config.seed,
        maxIter=config.kmeans_max_iter,
        tol=0.0,
        initMode="k-means||",
        featuresCol="features",
        predictionCol="raw_cluster",
    ).fit(points)
    assigned = model.transform(points)
    # Renumber by mean spend: one row per cluster reaches the driver.
    means = assigned.groupBy("raw_cluster").agg(F.avg(F.col("total_spent").cast("double")).alias("mean_spent")).collect()
    order = [row.raw_cluster for row in sorted(means, key=lambda row: (row.mean_spent, row.raw_cluster))]
    cluster = F.array_position(F.array(*map(F.lit, order)), F.col("raw_cluster")) - 1
    return assigned.select("customer_id", "order_count", "total_spent", cluster.cast(T.IntegerType()).alias("cluster"))


def cluster_distribution(clusters: DataFrame) -> DataFrame:
    """Accounts per cluster, largest first, ties by cluster number."""
    return value_counts(clusters, "cluster", "customers")


def cluster_profile(clusters: DataFrame) -> DataFrame:
    """Per cluster: size and mean joined order count and total paid, 2 decimals half up."""
    return (
        clusters.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            rounded_mean(F.sum("order_count"), F.count(F.lit(1))).alias("avg_order_count"),
            rounded_mean(F.sum("total_spent"), F.count(F.lit(1))).alias("avg_total_spent"),
        )
        .orderBy("cluster")
    )


def hash_fraction(*cols, seed: int = 42):
    """A uniform value in [0, 1) from a 64-bit hash of ``seed`` and ``cols``.

    It depends only on the values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(HASH_BUCKETS)).cast("double") / F.lit(float(HASH_BUCKETS))


def holdout_split(df: DataFrame, key, test_size: float = 0.2, seed: int = 42, by=None) -> DataFrame:
    """Add ``is_test``: a seeded split that depends only on the key values.

    Without ``by``, each row is a test row when a 64-bit hash of seed and key
    falls below ``test_size`` - about that share overall, with no shuffle.
    With ``by``, each group gets exactly ``ceil(test_size * n)`` test rows,
    the ones with the smallest hashes; use it for small groups only (the rank
    is a window over each group).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if by is None:
        return df.withColumn("is_test", hash_fraction(*keys, seed=seed) < F.lit(test_size))
    groups = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*groups)
    ranked = df.withColumns({
        "__n": F.count(F.lit(1)).over(w),
        "__rank": F.row_number().over(w.orderBy(hash_fraction(*groups, *keys, seed=seed), *keys)),
    })
    n_test = F.ceil(F.col("__n") * F.lit(test_size) - F.lit(1e-9))
    return ranked.withColumn("is_test", F.col("__rank") <= n_test).drop("__n", "__rank")


def customer_holdout_split(buyers: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seeded, reproducible split of accounts: ``is_test`` for about ``test_fraction``."""
    return holdout_split(buyers.select("customer_id"), "customer_id", config.test_fraction, config.seed)


def purchase_prediction(
    features: DataFrame, split: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit the target-year purchase classifier on training accounts; predict every account.

    The objective is the summed log-loss of the training rows plus half the
    squared norm of the two weights (intercept unpenalised). MLlib minimises
    the *mean* log-loss plus ``regParam`` times that penalty, so
    ``regParam = 1 / n_train`` gives the same minimiser; features are not
    standardised in the penalty.
    """
    label = f"purchased_{config.target_year}"
    data = features.join(split, "customer_id", "inner").withColumn(
        label, equals_flag("last_purchase_year", config.target_year)
    )
    assembled = with_feature_vector(data)
    model = fit_purchase_model(assembled.where(~F.col("is_test")), label)
    return model.transform(assembled).select(
        "customer_id", "order_count", "total_spent", "last_purchase_year", label,
        F.col("prediction").cast(T.IntegerType()).alias("prediction"), "is_test",
    )


def repeat_purchase_history(
    orders: DataFrame, payments: DataFrame, buyers: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per person who bought before the target year: orders, spending and days since the last one.

    The label ``bought_<year>`` says whether the person bought again from that
    year on; nothing else looks past its start. A person may own several accounts.
    """
    start = F.lit(f"{config.target_year}-01-01 00:00:00").cast(T.TimestampNTZType())
    bought = F.col("order_purchase_timestamp")
    per_account = orders.join(order_payment_totals(payments), "order_id", "left").groupBy("customer_id").agg(
        F.count_if(bought < start).alias("orders"),
        F.sum(F.when(bought < start, F.col("paid"))).alias("spent"),
        F.max(F.when(bought < start, bought)).alias("last"),
        F.max((bought >= start).cast("int")).alias("again"),
    )
    return (
        per_account.join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.sum("orders").alias("orders_before"),
            F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_SUM).alias("spent_before"),
            F.timestamp_diff("DAY", F.max("last"), start).cast("int").alias("days_since_last"),
            F.max("again").alias(f"bought_{config.target_year}"),
        )
        .where("orders_before > 0")
    )


def repeat_purchase_scores(history: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Probability that each person buys again, fitted on about four fifths of the persons.

    Logistic regression on the logarithms of the three figures. Without a
    training row there is nothing to fit and every score is 0.
    """
    label, figures = f"bought_{config.target_year}", ["orders_before", "spent_before", "days_since_last"]
    split = holdout_split(history, "customer_unique_id", config.test_fraction, config.seed)
    logs = {f"log_{c}": F.log1p(F.col(c).cast("double")) for c in figures}
    rows = VectorAssembler(inputCols=list(logs), outputCol="features").transform(split.withColumns(logs))
    train = rows.where(~F.col("is_test")).select("features", F.col(label).cast("double").alias("label")).persist()
    try:
        if train.isEmpty():
            scored = rows.withColumn("score", F.lit(0.0))
        else:
            model = LogisticRegression(family="binomial", maxIter=200).fit(train)
            scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    finally:
        train.unpersist()
    return scored.select("customer_unique_id", *figures, label, "is_test", "score")


def promised_orders(orders: DataFrame, lines: DataFrame, buyers: DataFrame, test_from: str) -> DataFrame:
    """Cleaned orders with a promised delivery date, and what was known about them at the purchase.

    ``was_late`` compares calendar days and is null without a delivery time.
    ``is_known`` marks the orders delivered before ``test_from``, the only ones
    whose outcome a model fitted then can know.
    """
    start = F.lit(test_from).cast(T.TimestampNTZType())
    bought, promised, received = map(F.col, (
        "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("items"), F.sum("freight_value").alias("freight")
    )
    days = F.timestamp_diff("HOUR", bought, promised) / F.lit(24.0)
    return (
        orders.where(promised.isNotNull())
        .join(per_order, "order_id", "left")
        .join(buyers.select("customer_id", "customer_state"), "customer_id", "left")
        .select(
            "order_id", (bought >= start).alias("is_test"),
            (F.to_date(received) > F.to_date(promised)).cast("int").alias("was_late"),
            ((bought < start) & (received < start)).alias("is_known"),
            F.greatest(F.lit(0.0), F.least(F.lit(90.0), days)).alias("promised_days"),
            F.coalesce("items", F.lit(0.0)).alias("items"), F.log1p(F.greatest(F.lit(0.0), F.coalesce("freight", F.lit(0.0))))
            .alias("log_freight"),
            "customer_state", F.timestamp_diff("HOUR", bought, received).alias("hours_taken"),
        )
    )


def late_delivery_scores(promised: DataFrame) -> DataFrame:
    """Probability that each order of :func:`promised_orders` arrives later than promised.

    Logistic regression on the days promised, bent at several lengths, and on how
    many more they are than deliveries to the buyer's state usually take.
    ``promised`` is read several times, so it should be a stored table. Without an
    order to learn from, every score is 0.
    """
    known = promised.where("is_known AND was_late IS NOT NULL")
    usual = known.groupBy("customer_state").agg((F.avg("hours_taken") / 24).alias("state_days"))
    overall = known.agg(F.avg("hours_taken") / 24).first()[0]
    if overall is None:
        return promised.select("order_id", "is_test", "was_late", F.lit(0.0).alias("score"))
    days = F.col("promised_days")
    figures = {f"over_{bend}": F.greatest(F.lit(0.0), days - bend) for bend in (0, 10, 15, 20, 30, 40)}
    figures["spare_days"] = days - F.coalesce("state_days", F.lit(overall))
    rows = promised.join(usual, promised["customer_state"].eqNullSafe(usual["customer_state"]), "left").withColumns(figures)
    rows = VectorAssembler(inputCols=[*figures, "items", "log_freight"], outputCol="features").transform(rows)
    train = rows.where("is_known AND was_late IS NOT NULL").select("features", F.col("was_late").cast("double").alias("label"))
    model = LogisticRegression(family="binomial", maxIter=100, regParam=1e-4).fit(train)
    return model.transform(rows).select("order_id", "is_test", "was_late", vector_to_array("probability")[1].alias("score"))


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble the two unscaled classifier features into ``features``."""
    return VectorAssembler(inputCols=["order_count", "total_spent_d"], outputCol="features").transform(
        df.withColumn("total_spent_d", F.col("total_spent").cast("double"))
    )


def fit_purchase_model(train: DataFrame, label: str):
    """Logistic regression minimising summed log-loss + 0.5 * |w|^2 (intercept free)."""
    n_train = train.count()
    return LogisticRegression(
        featuresCol="features",
        labelCol=label,
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-7,
        threshold=0.5,
    ).fit(train.withColumn(label, F.col(label).cast("double")))


def classification_report(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Computed from four confusion counts in one global aggregate; any 0/0 is 0.
    """
    y, p = F.col(label), F.col(prediction)
    counts = predictions.agg(
        F.sum(((y == 1) & (p == 1)).cast("long")).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("long")).alias("fp"),
        F.sum(((y == 1) & (p == 0)).cast("long")).alias("fn"),
        F.sum(((y == 0) & (p == 0)).cast("long")).alias("tn"),
    ).na.fill(0)

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))

    def f1(pr, rc):
        return F.when(pr + rc == 0, F.lit(0.0)).otherwise(2 * pr * rc / (pr + rc))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    m = counts.select(
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        (tp + fp + fn + tn).alias("n"), ratio(tp + tn, tp + fp + fn + tn).alias("acc"),
    ).select("*", f1(F.col("p1"), F.col("r1")).alias("f1_1"), f1(F.col("p0"), F.col("r0")).alias("f1_0"))

    def weighted(a0, a1):
        return ratio(F.col(a0) * F.col("s0") + F.col(a1) * F.col("s1"), F.col("n"))

    rows = [
        ("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("acc"), F.col("n")),
        ("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f1_0") + F.col("f1_1")) / 2, F.col("n")),
        ("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f1_0", "f1_1"), F.col("n")),
    ]
    structs = F.array(*[
        F.struct(
            F.lit(name).alias("label"), pr.cast("double").alias("precision"), rc.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("long").alias("support"),
        )
        for name, pr, rc, f, s in rows
    ])
    return m.select(F.inline(structs))


def state_month_holdout_split(trends: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per state with at least ``min_trend_points`` months: exactly ceil(f * n) test months.

    Months are ranked within their state by a seeded hash of (state, period),
    so the choice ignores sales and time order and is reproducible. The window
    runs over the state-month rows, a few hundred per state at most.
    """
    rows = keep_groups_min_size(
        trends.where(F.col("customer_state").isNotNull()), "customer_state", config.min_trend_points
    ).select("customer_state", "year", "month", "period")
    return holdout_split(rows, "period", config.test_fraction, config.seed, by="customer_state").orderBy(
        "customer_state", "year", "month"
    )


def state_sales_forecast(trends: DataFrame, first: str = "2018-06", months: int = 3) -> DataFrame:
    """Forecast each state's payment sales for ``months`` months from ``first`` on, beside what was then sold.

    Single states sell unevenly, the whole country much less so: the forecast is the
    country's mean of the last three months times the state's share of the last
    twelve. Only sales before ``first`` count. ``actual`` is 0 for a month without
    sales and null after the last month that any state has.
    """
    start = int(first[:4]) * 12 + int(first[5:])
    period, sales = F.col("period"), F.col("total_sales")
    within = lambda low, high: F.coalesce(F.sum(F.when(period.between(low, high), sales)), F.lit(0)).cast(MONEY_SUM)
    ahead = range(start, start + months)
    states = trends.where("customer_state IS NOT NULL").groupBy("customer_state").agg(
        F.min("period").alias("since"), F.max("period").alias("until"),
        within(start - 12, start - 1).alias("year"), within(start - 3, start - 1).alias("quarter"),
        F.array(*[F.struct(F.lit(month).alias("period"), within(month, month).alias("sold")) for month in ahead]).alias("ahead"),
    )
    country = Window.partitionBy()  # one row per state
    share = F.try_divide(F.col("year").cast("double"), F.sum("year").over(country).cast("double"))
    level = F.sum("quarter").over(country).cast("double") / 3
    return states.select(
        "customer_state", "since", F.max("until").over(country).alias("until"),
        F.coalesce(share * level, F.lit(0.0)).alias("forecast"), F.explode("ahead").alias("month"),
    ).where(F.col("since") < start).select(
        "customer_state", month_of_index("month.period").alias("month"), "forecast",
        F.when(F.col("month.period") <= F.col("until"), F.col("month.sold")).alias("actual"),
    ).orderBy("customer_state", "month")


def regression_metrics(df: DataFrame, y: str, prediction: str, by) -> DataFrame:
    """Per group: ``n_test``, mean squared error and R-squared of ``prediction`` against ``y``.

    R-squared is 1 - residual / total sum of squares about the group's mean of
    ``y``; null below two rows; with no spread in ``y`` it is 1 for a perfect
    fit (up to rounding), else 0. The group mean comes from a first aggregate joined back on
    the group key, so no group is gathered into one task.
    """
    groups = [by] if isinstance(by, str) else list(by)
    means = df.groupBy(*groups).agg(F.avg(F.col(y).cast("double")).alias("__mean"))
    err = F.col(y).cast("double") - F.col(prediction).cast("double")
    dev = F.col(y).cast("double") - F.col("__mean")
    sums = df.join(means, groups, "inner").groupBy(*groups).agg(
        F.count(F.lit(1)).cast(T.IntegerType()).alias("n_test"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("__ss_res"),
        F.sum(dev * dev).alias("__ss_tot"),
        (F.min(y) == F.max(y)).alias("__same"),
        F.sum(F.col(y).cast("double") * F.col(y).cast("double")).alias("__ss"),
    )
    r2 = (
        F.when(F.col("n_test") < 2, F.lit(None).cast("double"))
        .when(F.col("__same"), F.when(F.col("__ss_res") <= 1e-18 * F.col("__ss"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("__ss_res") / F.col("__ss_tot"))
    )
    return sums.select(*groups, "n_test", "mse", r2.alias("r2"))


def sales_trend_prediction(trends: DataFrame, split: DataFrame) -> DataFrame:
    """Per state: least-squares line of ``total_sales`` on ``period`` over training
    months, with MSE and R-squared on the test months.

    Slope and intercept are grouped ``regr_slope``/``regr_intercept``
    aggregates, so all states fit in one pass; the lines are joined back to
    the test months (one row of coefficients per state) and scored there.
    """
    rows = trends.select("customer_state", "period", F.col("total_sales").cast("double").alias("y")).join(
        split.select("customer_state", "period", "is_test"), ["customer_state", "period"], "inner"
    )
    fits = rows.where(~F.col("is_test")).groupBy("customer_state").agg(
        F.regr_slope("y", F.col("period").cast("double")).alias("slope"),
        F.regr_intercept("y", F.col("period").cast("double")).alias("intercept"),
    )
    test = rows.where(F.col("is_test")).join(fits, "customer_state", "inner").withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col("period")
    )
    metrics = regression_metrics(test, "y", "fitted", "customer_state")
    periods = test.groupBy("customer_state").agg(
        F.sort_array(F.collect_list(F.col("period").cast(T.IntegerType()))).alias("test_periods")
    )
    months = rows.groupBy("customer_state").agg(F.count(F.lit(1)).cast(T.IntegerType()).alias("n_months"))
    return (
        months.join(fits, "customer_state", "inner")
        .join(metrics, "customer_state", "inner")
        .join(periods, "customer_state", "inner")
        .select("customer_state", "n_months", "n_test", "test_periods", "slope", "intercept", "mse", "r2")
        .orderBy("customer_state")
    )
