"""Runnable jobs: each takes a session and the folder holding the raw exports.

Every job loads the raw tables below ``root``, derives the cleaned tables it
needs and returns its result as a DataFrame (lazily, except where a model must
be fitted or a stream run first). Jobs that store result tables write them to
``out_dir`` when given, otherwise to a fresh folder below the session's
checkpoint folder (see :mod:`marketlens.session`), and return the stored table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.operators import cleaning, quality
from marketlens.operators.relational import item_facts as join_item_facts
from marketlens.operators.relational import payment_facts as join_payment_facts
from marketlens.plans import customers, dashboard, models, orders, pipeline, places, reports
from marketlens.plans.prepared import Prepared
from marketlens.session import run_folder
from marketlens.sources.files import write_table
from marketlens.sources.tables import load_table, table_path
from marketlens.streaming import orders as stream_orders
from marketlens.streaming import payments as stream_payments
from marketlens.streaming.tables import read_written


def _prep(spark: SparkSession, root: str, config: AnalysisConfig = DEFAULT_CONFIG) -> Prepared:
    return Prepared.load(spark, root, config)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def _store(spark: SparkSession, df: DataFrame, path: str, order=None) -> DataFrame:
    """Write a result table and return it as stored, in ``order`` when given."""
    write_table(df, path)
    stored = spark.read.parquet(path)
    return stored.orderBy(*order) if order else stored


# --- cleaning ----------------------------------------------------------------------


def _stored_exports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Add the order exports below ``root`` to the table of all exports below ``out``, and return that table."""
    path = f"{out}/exports"
    exports = spark.read.schema(schemas.PURCHASE_ORDERS).parquet(table_path(root, "purchase_orders"))
    stored = read_written(spark, path, schemas.PURCHASE_ORDERS)
    orders.unseen_exports(exports, stored).write.mode("append").parquet(path)
    return spark.read.schema(schemas.PURCHASE_ORDERS).parquet(path)


def current_orders_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the order exports into the current-orders table; the latest export of each order wins.

    Running the job again over the same exports leaves the table unchanged, and
    running it over further exports later continues it.
    """
    out = _out(spark, out_dir, "current-orders")
    return _store(spark, cleaning.current_orders(_stored_exports(spark, root, out)), f"{out}/current_orders")


def order_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every exported state of every order with the period it was valid, for reports as of any past moment.

    Later batches of exports are added by running the job again with the same
    ``out_dir``; they may be older than those already there.
    """
    out = _out(spark, out_dir, "order-history")
    return _store(spark, orders.order_history(_stored_exports(spark, root, out)), f"{out}/order_history")


def buyer_dimension(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One clean row per buyer account, stored as the cleaned customers table."""
    path = f"{_out(spark, out_dir, 'buyers')}/cleaned_customers"
    return _store(spark, _prep(spark, root).buyer_rows, path)


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payments with positive amount and instalments, amounts in exact cents."""
    return _prep(spark, root).cleaned_payments


def clean_and_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the four cleaned tables and the quarantine; return the stored cleaned orders."""
    paths = pipeline.clean_and_export(_prep(spark, root), _out(spark, out_dir, "clean-and-export"))
    return spark.read.parquet(paths["cleaned_orders"])


def cleaned_csv_exchange(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hand the cleaned tables over as CSV files; returns the orders as read back from them."""
    return pipeline.exchange_as_csv(_prep(spark, root), _out(spark, out_dir, "csv-exchange"))["cleaned_orders"]


def repaired_buyer_places(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every account's postal prefix, city and state in one spelling, gaps filled from accounts nearby."""
    out = _out(spark, out_dir, "buyer-places")
    cleaned = _store(spark, places.clean_places(_prep(spark, root).buyer_rows), f"{out}/clean_places")
    return _store(spark, places.repaired_buyer_places(cleaned), f"{out}/repaired_places")


def rejected_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current orders that cleaning drops, with the reason, stored next to the cleaned tables."""
    return _store(spark, _prep(spark, root).rejected_orders, f"{_out(spark, out_dir, 'clean-and-export')}/rejected_orders")


def _stored_facts(spark: SparkSession, p: Prepared, name: str) -> tuple:
    """Order facts and buyer rows, written and read back.

    A join on stored tables can be split where one account holds a large share
    of the orders; a join on the aggregates that derive them can not.
    """
    out = _out(spark, None, name)
    return _store(spark, p.order_facts, f"{out}/orders"), _store(spark, p.buyer_rows, f"{out}/buyers")


def item_facts(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of cleaned orders of known buyers, with order and place attributes."""
    p = _prep(spark, root)
    return join_item_facts(p.order_lines, *_stored_facts(spark, p, "item-facts"))


def payment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments of cleaned orders of known buyers, with order and place attributes."""
    p = _prep(spark, root)
    return join_payment_facts(p.cleaned_payments, *_stored_facts(spark, p, "payment-facts"))


# --- reports -------------------------------------------------------------------------


def customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The 15 states with the most buyer accounts."""
    return reports.customers_by_state(_prep(spark, root).buyer_rows)


def customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The 20 city names with the most buyer accounts, one name across states one group."""
    return reports.customers_by_city(_prep(spark, root).buyer_rows)


def customers_by_city_folded(spark: SparkSession, root: str) -> DataFrame:
    """The 20 cities with the most accounts, names folded for case, accents and spacing."""
    return reports.customers_by_city_folded(_prep(spark, root).buyer_rows)


def distinct_states(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct buyer states, as offered by the dashboard's state selector."""
    return reports.distinct_states(_prep(spark, root).buyer_rows)


def spend_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The 15 cities with the largest cleaned payment sales."""
    p = _prep(spark, root)
    return reports.spend_by_city(p.order_facts, p.cleaned_payments, p.buyer_rows)


def spend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payment sales per buyer state, largest first."""
    p = _prep(spark, root)
    return reports.spend_by_state(p.order_facts, p.cleaned_payments, p.buyer_rows)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payment rows and their share per payment type."""
    return reports.payment_mix(_prep(spark, root).cleaned_payments)


def orders_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders per weekday of purchase, Monday = 0."""
    p = _prep(spark, root)
    return reports.orders_by_weekday(p.order_facts, p.cleaned_payments)


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Payment sales per weekday of purchase."""
    p = _prep(spark, root)
    return reports.sales_by_weekday(p.order_facts, p.cleaned_payments)


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders per hour of purchase."""
    p = _prep(spark, root)
    return reports.orders_by_hour(p.order_facts, p.cleaned_payments)


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Payment sales per hour of purchase."""
    p = _prep(spark, root)
    return reports.sales_by_hour(p.order_facts, p.cleaned_payments)


def weekday_hour_grid(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders and payment sales per weekday and hour of purchase."""
    p = _prep(spark, root)
    return reports.weekday_hour_grid(p.order_facts, p.cleaned_payments)


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders per order status, most frequent first."""
    return reports.orders_by_status(_prep(spark, root).order_facts)


def top_products_by_price(spark: SparkSession, root: str) -> DataFrame:
    """The 15 products with the highest mean line price."""
    return reports.top_products_by_price(_prep(spark, root).order_lines)


def monthly_order_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders per purchase year and month, in time order."""
    return reports.monthly_order_trend(_prep(spark, root).order_facts)


def monthly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders per purchase month, labelled yyyy-MM."""
    return reports.monthly_order_counts(_prep(spark, root).order_facts)


def monthly_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders per purchase month and order status."""
    return reports.monthly_status_mix(_prep(spark, root).order_facts)


def region_sales(spark: SparkSession, root: str) -> DataFrame:
    """Item sales of the ten states with the largest item sales."""
    p = _prep(spark, root)
    return reports.region_sales(p.order_facts, p.order_lines, p.buyer_rows)


def region_sales_for_state(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Item sales of one chosen state (default from the configuration)."""
    p = _prep(spark, root)
    return reports.region_sales_for_state(
        p.order_facts, p.order_lines, p.buyer_rows, p.config.default_state if state is None else state
    )


def region_per_capita(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Item sales per million residents, stored as the region analysis table."""
    p = _prep(spark, root)
    df = reports.region_per_capita(p.order_facts, p.order_lines, p.buyer_rows, p.population)
    path = f"{_out(spark, out_dir, 'region')}/region_analysis"
    return _store(spark, df, path, [F.col("sales_per_capita").desc_nulls_last(), "state"])


def state_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer state: accounts, orders, payment and item sales, population, per-capita sales."""
    p = _prep(spark, root)
    return reports.state_scorecard(p.buyer_rows, p.order_facts, p.cleaned_payments, p.order_lines, p.population)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline figures: orders, item sales, buyer accounts."""
    p = _prep(spark, root)
    return reports.kpi_summary(p.order_facts, p.order_lines, p.buyer_rows)


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures as display text."""
    return reports.kpi_cards(kpi_summary(spark, root))


def _trends(spark: SparkSession, root: str) -> DataFrame:
    p = _prep(spark, root)
    return reports.state_monthly_sales(p.order_facts, p.cleaned_payments, p.buyer_rows)


def _trend_order() -> list:
    return [F.col("customer_state").asc_nulls_last(), "year", "month"]


def state_monthly_sales(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Orders and payment sales per state and month, stored as the sales trends table."""
    path = f"{_out(spark, out_dir, 'trends')}/sales_trends"
    return _store(spark, _trends(spark, root), path, _trend_order())


def ranked_state_trends(spark: SparkSession, root: str) -> DataFrame:
    """Every state's monthly payment sales, states ranked by total sales."""
    return dashboard.ranked_state_trends(_trends(spark, root))


def top_state_sales_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment sales of the five states with the largest total sales."""
    return dashboard.top_state_sales_trends(_trends(spark, root))


def most_active_state_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order counts of the five states with the most months of sales."""
    return dashboard.most_active_state_trends(_trends(spark, root))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, on-time share, delivery days and lateness per state and month."""
    p = _prep(spark, root)
    return reports.delivery_performance(p.cleaned_orders, p.buyer_rows)


def top_sellers_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """The 20 sellers with the largest item sales over lines of cleaned orders."""
    p = _prep(spark, root)
    return reports.top_sellers_by_sales(p.order_facts, p.order_lines)


def payment_installments_mix(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments per payment type and instalment count, with each count's share of its type."""
    return reports.payment_installments_mix(_prep(spark, root).cleaned_payments)


def freight_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Item sales, freight and freight share of item sales per buyer state."""
    p = _prep(spark, root)
    return reports.freight_by_state(p.order_facts, p.order_lines, p.buyer_rows)


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What was paid for each cleaned order against what its items and freight cost."""
    p = _prep(spark, root)
    return orders.order_payment_reconciliation(p.order_facts, p.cleaned_payments, p.order_lines)


def order_category_trends(spark: SparkSession, root: str) -> DataFrame:
    """Orders and item sales per product category and purchase month, with English names."""
    p = _prep(spark, root)
    return orders.order_category_trends(
        p.order_facts, p.order_lines, load_table(spark, root, "products"), load_table(spark, root, "category_names")
    )


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    p = _prep(spark, root)
    return orders.customer_cohort_retention(p.order_facts, p.buyer_rows)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift over chance."""
    return orders.products_bought_together(*_stored_baskets(spark, _prep(spark, root), _out(spark, None, "baskets")))


def _stored_baskets(spark: SparkSession, p: Prepared, out: str) -> tuple:
    """The different products of each order, and the number of orders of each product."""
    baskets = _store(spark, orders.baskets(p.order_facts, p.raw.order_lines), f"{out}/baskets")
    return baskets, _store(spark, orders.orders_per_product(baskets), f"{out}/products")


def product_recommendations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Five products for every customer, judged by what is bought together with their own purchases."""
    p = _prep(spark, root)
    out = _out(spark, out_dir, "recommendations")
    baskets, counts = _stored_baskets(spark, p, out)
    pairs = _store(spark, orders.products_bought_together(baskets, counts), f"{out}/pairs")
    owned = _store(spark, orders.persons_products(baskets, p.order_facts, p.buyer_rows), f"{out}/owned")
    tastes = _store(spark, orders.equal_tastes(owned), f"{out}/tastes")
    chosen = orders.product_recommendations(owned, tastes, pairs, counts)
    return _store(spark, chosen, f"{out}/recommendations")


def seller_dispatch_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """How often and how late each seller hands items to the carrier."""
    p = _prep(spark, root)
    return orders.seller_dispatch_punctuality(p.cleaned_orders, p.order_lines)


# --- customers and RFM -------------------------------------------------------------


def _features(p: Prepared, keep=()) -> DataFrame:
    return customers.account_features(p.buyer_rows, p.order_facts, p.cleaned_payments, keep)


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Per account: joined order count, total paid, last purchase time and year."""
    p = _prep(spark, root)
    return customers.customer_features(p.buyer_rows, p.order_facts, p.cleaned_payments)


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per account as of the configured date."""
    p = _prep(spark, root)
    return customers.rfm_metrics(_features(p), p.config)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """RFM bin scores per account and their sum."""
    p = _prep(spark, root)
    return customers.rfm_scores(customers.rfm_metrics(_features(p), p.config), p.config).select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score"
    )


def _rfm(spark: SparkSession, root: str) -> DataFrame:
    p = _prep(spark, root)
    return customers.rfm_analysis(_features(p), p.config).select(*customers.RFM_COLUMNS)


def rfm_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The full RFM table, stored for the dashboards."""
    return _store(spark, _rfm(spark, root), f"{_out(spark, out_dir, 'rfm')}/rfm_analysis")


def rfm_analysis_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """RFM analysis with frequency counting distinct orders."""
    p = _prep(spark, root, DEFAULT_CONFIG.with_options(distinct_orders=True))
    return customers.rfm_analysis(_features(p), p.config).select(*customers.RFM_COLUMNS)


def rfm_analysis_recent_first(spark: SparkSession, root: str) -> DataFrame:
    """RFM analysis with recency scored so that recent buyers score highest."""
    p = _prep(spark, root, DEFAULT_CONFIG.with_options(recent_is_best=True))
    return customers.rfm_analysis(_features(p), p.config).select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        "rfm_score", "customer_segment",
    )


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per RFM segment: accounts and mean recency, frequency and monetary value."""
    return customers.segment_profile(_rfm(spark, root))


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per RFM segment, largest first."""
    return customers.segment_distribution(_rfm(spark, root))


def segment_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per state and RFM segment, with each segment's share of the state."""
    p = _prep(spark, root)
    return customers.segment_by_state(customers.rfm_analysis(_features(p, ("customer_state",)), p.config))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per account: place, features, RFM and the target-year label."""
    p = _prep(spark, root)
    return customers.customer_360(_features(p, customers.PLACE_COLUMNS), p.config)


def approx_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per state, for tables too large to count exactly."""
    return customers.approx_customers_by_state(load_table(spark, root, "buyers"))


def approx_monthly_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying accounts per purchase month."""
    return customers.approx_monthly_active_buyers(_prep(spark, root).order_facts)


def approx_monetary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of money paid per buying account."""
    p = _prep(spark, root)
    return customers.approx_monetary_quantiles(customers.rfm_metrics(_features(p), p.config))


# --- models --------------------------------------------------------------------------


def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    """Customer features, written first: z-scores read them once for the statistics and once for the rows."""
    return _store(spark, customer_features(spark, root), f"{_out(spark, None, 'features')}/customer_features")


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of joined order count and total paid, the clustering feature space."""
    return models.standardized_features(_stored_features(spark, root))


def _clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.user_segmentation(_stored_features(spark, root), DEFAULT_CONFIG)


def user_segmentation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Three k-means clusters of accounts, stored as the user clusters table."""
    return _store(spark, _clusters(spark, root), f"{_out(spark, out_dir, 'clusters')}/user_clusters")


def cluster_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per customer cluster, largest first."""
    return models.cluster_distribution(_clusters(spark, root))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer cluster: size, mean order count and mean total paid."""
    return models.cluster_profile(_clusters(spark, root))


def customer_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, reproducible 80/20 split of accounts for the purchase classifier."""
    p = _prep(spark, root)
    return models.customer_holdout_split(p.buyer_rows, p.config)


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    features = _stored_features(spark, root)  # read by the fit and again by the predictions
    return models.purchase_prediction(features, models.customer_holdout_split(features, DEFAULT_CONFIG), DEFAULT_CONFIG)


LABEL = f"purchased_{DEFAULT_CONFIG.target_year}"


def purchase_prediction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the purchase classifier, store every account's prediction and the test-row report."""
    out = _out(spark, out_dir, "predictions")
    scored = _predictions(spark, root)
    write_table(models.classification_report(scored.where(F.col("is_test")), LABEL), f"{out}/classification_report")
    return _store(spark, scored.drop("is_test"), f"{out}/purchase_predictions")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support of the purchase classifier on its test rows."""
    return models.classification_report(_predictions(spark, root).where(F.col("is_test")), LABEL)


def repeat_purchase_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How likely each earlier customer is to buy again in the target year.

    Stored with a report of precision, recall and accuracy on the test persons,
    counting a score of at least 0.5 as a repeat purchase.
    """
    p = _prep(spark, root)
    out = _out(spark, out_dir, "repeat-purchases")
    history = models.repeat_purchase_history(p.order_facts, p.cleaned_payments, p.buyer_rows, p.config)
    history = _store(spark, history, f"{out}/history")
    scores = _store(spark, models.repeat_purchase_scores(history, p.config), f"{out}/scores")
    tested = scores.where("is_test").withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    write_table(models.classification_report(tested, f"bought_{p.config.target_year}"), f"{out}/report")
    return scores


def late_delivery_scores(
    spark: SparkSession, root: str, test_from: str = "2018-05-01 00:00:00", out_dir: str | None = None
) -> DataFrame:
    """How likely each order was, at its purchase, to arrive later than promised.

    Stored with a report of precision, recall and accuracy on the delivered test
    orders, counting a score of at least 0.5 as late.
    """
    p = _prep(spark, root)
    out = _out(spark, out_dir, "late-deliveries")
    promised = models.promised_orders(p.cleaned_orders, p.order_lines, p.buyer_rows, test_from)
    promised = _store(spark, promised, f"{out}/promised_orders")
    scores = _store(spark, models.late_delivery_scores(promised), f"{out}/scores")
    tested = scores.where("is_test AND was_late IS NOT NULL").withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    write_table(models.classification_report(tested, "was_late"), f"{out}/report")
    return scores


def state_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each state's payment sales of three months, forecast from the months before."""
    return models.state_sales_forecast(_trends(spark, root))


def state_month_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded split of each state's months into training and test months."""
    return models.state_month_holdout_split(_trends(spark, root))


def sales_trend_prediction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit per-state trend lines; store the trend table (every state) and the fit table."""
    out = _out(spark, out_dir, "trend-fits")
    trends = _store(spark, _trends(spark, root), f"{out}/sales_trends")
    fits = models.sales_trend_prediction(trends, models.state_month_holdout_split(trends))
    return _store(spark, fits, f"{out}/trend_fits", ["customer_state"])


# --- data quality ----------------------------------------------------------------------


def referential_integrity_check(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Count each check's offending rows after writing them to a quarantine folder per check."""
    paths = pipeline.write_quarantine(_prep(spark, root), _out(spark, out_dir, "integrity"))
    return quality.referential_integrity_check({name: spark.read.parquet(path) for name, path in paths.items()})


def export_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows, distinct keys and conflicting keys."""
    raw = _prep(spark, root).raw
    return quality.export_duplicates_report({
        "buyers": raw.buyers,
        "purchase_orders": raw.purchase_orders,
        "order_payments": raw.order_payments,
        "order_lines": raw.order_lines,
    })


def raw_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values, distinct values and outliers in every column of the raw tables."""
    names = ("buyers", "purchase_orders", "order_payments", "order_lines")
    return quality.raw_data_profile({name: load_table(spark, root, name) for name in names})


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How orders move between statuses from one export to the next."""
    return quality.order_status_transitions(_prep(spark, root).raw.purchase_orders)


# --- whole runs ----------------------------------------------------------------------------


def full_batch_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole batch job; return the manifest of written tables."""
    return pipeline.full_batch_run(spark, _prep(spark, root), _out(spark, out_dir, "batch"))


def _stored_panels(spark: SparkSession, root: str, state: str | None, out_dir: str | None) -> dict:
    """Write each dashboard panel as its own table and return them as stored.

    Reuses the cleaned and result tables below ``out_dir``; the batch job, with
    its model fits, runs only where one of them is missing.
    """
    out = _out(spark, out_dir, "dashboard")
    try:
        panels = dashboard.refresh_dashboard(spark, out, state)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        panels = dashboard.panel_datasets(pipeline.store_results(spark, _prep(spark, root), out), state)
    return {name: _store(spark, df, f"{out}/panels/{name}") for name, df in panels.items()}


def dashboard_refresh(
    spark: SparkSession, root: str, state: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every panel table below ``out_dir/panels``; returns their names and row counts."""
    counts = [(name, df.count()) for name, df in _stored_panels(spark, root, state, out_dir).items()]
    return spark.createDataFrame(counts, "panel string, rows long")


def dashboard_panels(
    spark: SparkSession, root: str, state: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The figures of every dashboard panel, for all states or one chosen state."""
    return dashboard.panel_figures(_stored_panels(spark, root, state, out_dir))


# --- streams ---------------------------------------------------------------------------
# Each stream job consumes every export file available below ``root`` and stops.
# Its tables and stream checkpoint live in ``work_dir``; run the job again with
# the same ``work_dir`` to resume after a stop or to take in new files. Without
# one, a fresh folder below the session's checkpoint folder is used.


def _stream_folders(spark: SparkSession, name: str, work_dir: str | None = None) -> tuple:
    work = _out(spark, work_dir, name)
    return f"{work}/tables", f"{work}/checkpoint"


def stream_current_orders(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Current orders kept up to date from the stream of order exports."""
    tables, checkpoint = _stream_folders(spark, "stream-current-orders", work_dir)
    state = stream_orders.run_order_stream(spark, table_path(root, "purchase_orders"), tables, checkpoint)
    return state.current_orders()


def stream_clean_orders(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Cleaned orders (and the quarantine beside them) kept current from the export stream."""
    tables, checkpoint = _stream_folders(spark, "stream-clean-orders", work_dir)
    state = stream_orders.run_order_stream(spark, table_path(root, "purchase_orders"), tables, checkpoint)
    return state.cleaned_orders()


def stream_customer_activity(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per-account distinct cleaned orders and latest purchase, kept current from the export stream."""
    tables, checkpoint = _stream_folders(spark, "stream-customer-activity", work_dir)
    state = stream_orders.run_order_stream(spark, table_path(root, "purchase_orders"), tables, checkpoint)
    return state.account_activity()


def stream_monthly_order_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running distinct orders per purchase month over the export stream."""
    tables, checkpoint = _stream_folders(spark, "stream-monthly-orders", work_dir)
    return stream_orders.run_monthly_order_counts(spark, table_path(root, "purchase_orders"), tables, checkpoint)


def stream_daily_orders_watermarked(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Distinct orders per purchase day with a three-day watermark; open days flushed at end of input."""
    tables, checkpoint = _stream_folders(spark, "stream-daily-orders", work_dir)
    source = table_path(root, "purchase_orders")
    closed = stream_orders.run_daily_orders_watermarked(spark, source, tables, checkpoint)
    return stream_orders.flush_open_days(spark, closed, load_table(spark, root, "purchase_orders"))


def stream_payment_mix(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running payment-type mix of cleaned payments over the payment stream."""
    tables, checkpoint = _stream_folders(spark, "stream-payment-mix", work_dir)
    return stream_payments.run_payment_mix(spark, table_path(root, "order_payments"), tables, checkpoint)


def stream_state_sales(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running payment sales per buyer state over the payment stream."""
    tables, checkpoint = _stream_folders(spark, "stream-state-sales", work_dir)
    p = _prep(spark, root)
    order_places = _store(spark, stream_payments.order_places(*_stored_facts(spark, p, "order-places")), f"{tables}/order_places")
    return stream_payments.run_state_sales(
        spark, table_path(root, "order_payments"), order_places, f"{tables}/state_sales", checkpoint
    )
