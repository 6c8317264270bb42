"""Reading and writing stored tables: CSV with a byte-order mark, round trips, SQL views."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from marketlens import schemas
from marketlens.sources import (
    load_raw_tables,
    load_results,
    population_dimension,
    read_csv_table,
    run_sql,
    write_table,
)
from marketlens.sources.files import RESULT_TABLES
from tests.conftest import as_bag, scratch_dir


def test_csv_reader_strips_the_byte_order_mark_and_nulls_missing_tokens(spark):
    # A small category file made up for the test, with a byte-order mark and missing values.
    folder = scratch_dir("csv-")
    path = os.path.join(folder, "categories.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeffproduct_category_name,product_category_name_english,rank\n")
        f.write('beleza_saude,health_beauty,1\n')
        f.write('"cama, mesa",bed_table,NA\n')
        f.write('informatica,,x\n')
    schema = T.StructType([T.StructField("rank", T.IntegerType())])
    rows = read_csv_table(spark, path, schema).orderBy("product_category_name").collect()
    assert list(rows[0].asDict()) == ["product_category_name", "product_category_name_english", "rank"]
    assert [tuple(r) for r in rows] == [
        ("beleza_saude", "health_beauty", 1),
        ("cama, mesa", "bed_table", None),
        ("informatica", None, None),
    ]


def test_csv_and_parquet_round_trips(spark, sf0001):
    raw = load_raw_tables(spark, sf0001)
    folder = scratch_dir("write-")
    write_table(raw.order_payments, f"{folder}/payments_csv", fmt="csv")
    back = read_csv_table(spark, f"{folder}/payments_csv", schemas.ORDER_PAYMENTS)
    assert as_bag(back.collect()) == as_bag(raw.order_payments.collect())
    write_table(raw.buyers, f"{folder}/buyers")
    assert as_bag(spark.read.parquet(f"{folder}/buyers").collect()) == as_bag(raw.buyers.collect())


def test_load_results_reads_every_stored_table(spark):
    folder = scratch_dir("results-")
    for name in RESULT_TABLES:
        write_table(spark.createDataFrame([(name,)], "table string"), f"{folder}/{name}")
    tables = load_results(spark, folder)
    assert sorted(tables) == sorted(RESULT_TABLES)
    assert all(df.first().table == name for name, df in tables.items())


def test_run_sql_registers_views_by_name(spark, sf0001):
    raw = load_raw_tables(spark, sf0001)
    df = run_sql(spark, {"buyers": raw.buyers}, "SELECT count(DISTINCT customer_id) AS n FROM buyers")
    assert df.first().n == raw.buyers.select("customer_id").distinct().count()


def test_population_dimension_from_rows_or_table(spark, sf0001):
    default = population_dimension(spark)
    assert default.count() == 10
    stored = population_dimension(spark, table=load_raw_tables(spark, sf0001).state_population)
    assert stored.count() == 20
    dup = population_dimension(spark, rows=[("SP", 1), ("SP", 5), ("RJ", 2)])
    assert sorted(tuple(r) for r in dup.collect()) == [("RJ", 2), ("SP", 5)]


def test_missing_required_column_is_reported_by_name(spark):
    import pytest

    from marketlens.sources.tables import conform

    df = spark.createDataFrame([("c1",)], "customer_id string")
    with pytest.raises(schemas.MissingColumnsError, match="customer_city"):
        conform(df, "buyers")


def test_large_cluster_settings_apply_to_a_builder():
    from pyspark.sql import SparkSession

    from marketlens.session import LARGE_CLUSTER_SETTINGS, with_large_cluster_settings

    # A fresh builder: configuring the shared SparkSession.builder would leak
    # these settings into every later getOrCreate() of the test session.
    builder = with_large_cluster_settings(SparkSession.Builder())
    assert isinstance(builder, SparkSession.Builder)
    assert LARGE_CLUSTER_SETTINGS["spark.sql.adaptive.skewJoin.enabled"] == "true"
