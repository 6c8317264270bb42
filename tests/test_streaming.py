"""Streaming jobs: final tables equal the batch results whatever the batch boundaries,
arrival order, stops and restarts."""

from __future__ import annotations

import os
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest

from marketlens import schemas
from marketlens.functions.scalar import TIMESTAMP_SHAPE
from marketlens.plans import reports
from marketlens.plans.prepared import Prepared
from marketlens.plans.sql import reference_sql
from marketlens.streaming import orders as stream_orders
from marketlens.streaming import payments as stream_payments
from tests.conftest import as_bag, duckdb_over, scratch_dir


def _write_parts(table, folder, parts, start=0, reverse=False):
    """Split an Arrow table into ``parts`` files in stored order; returns their paths."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks.reverse()
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{start + i:04d}.parquet")
        pq.write_table(chunk, path)
        stamp = time.time() - 1000 + start + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def orders_table(sf001):
    return pq.read_table(f"{sf001}/purchase_orders.parquet")


@pytest.fixture(scope="module")
def batch(spark, sf001):
    return Prepared.load(spark, sf001)


def _check_order_state(state, batch):
    assert as_bag(state.current_orders().collect()) == as_bag(batch.current_orders.collect())
    assert as_bag(state.cleaned_orders().collect()) == as_bag(batch.cleaned_orders.collect())
    assert as_bag(state.quarantine().collect()) == as_bag(batch.rejected_orders.collect())


def test_order_state_survives_a_stop_and_restart(spark, orders_table, batch):
    work = scratch_dir("stream-")
    source = f"{work}/exports"
    first = orders_table.slice(0, orders_table.num_rows * 3 // 5)
    rest = orders_table.slice(first.num_rows)
    _write_parts(first, source, 3)
    args = (spark, source, f"{work}/tables", f"{work}/checkpoint")
    stream_orders.run_order_stream(*args, max_files_per_trigger=1)
    _write_parts(rest, source, 2, start=3)
    state = stream_orders.run_order_stream(*args, max_files_per_trigger=1)
    _check_order_state(state, batch)
    assert state.exports().count() == orders_table.num_rows
    activity = batch.cleaned_orders.groupBy("customer_id").agg(
        {"order_id": "count", "order_purchase_timestamp": "max"}
    ).select("customer_id", "count(order_id)", "max(order_purchase_timestamp)")
    assert as_bag(state.account_activity().collect()) == as_bag(activity.collect())


def test_order_state_does_not_depend_on_arrival_order(spark, orders_table, batch):
    work = scratch_dir("stream-")
    source = f"{work}/exports"
    _write_parts(orders_table, source, 4, reverse=True)
    state = stream_orders.run_order_stream(
        spark, source, f"{work}/tables", f"{work}/checkpoint", max_files_per_trigger=1
    )
    _check_order_state(state, batch)


class _Stream:
    """An order stream over a folder to which the test adds export files."""

    def __init__(self, spark, rows):
        self.spark, self.work, self.files = spark, scratch_dir("stream-"), 0
        self.tables = self.add(rows)

    def add(self, rows):
        frame = pd.DataFrame(rows, columns=schemas.PURCHASE_ORDERS.names)
        self.spark.createDataFrame(frame, schemas.PURCHASE_ORDERS).coalesce(1).write.mode("append").parquet(f"{self.work}/in")
        return self.run(f"{self.work}/checkpoint")

    def run(self, checkpoint):
        return stream_orders.run_order_stream(self.spark, f"{self.work}/in", f"{self.work}/tables", checkpoint)


def _newer(row, days=5, **changes):
    """A later export of an order, made up for the test."""
    return row | changes | {"exported_at": row["exported_at"] + pd.Timedelta(days=days)}


def test_an_empty_table_has_no_orders(spark):
    tables = stream_orders.OrderTables(spark, f"{scratch_dir('stream-')}/tables")
    assert tables.current_orders().count() == 0
    tables.refresh()
    assert tables.cleaned_orders().count() == 0


def test_exports_taken_in_again_change_nothing(spark, orders_table):
    rows = orders_table.slice(0, 500).to_pylist()
    stream = _Stream(spark, rows)
    once = as_bag(stream.tables.current_orders().collect())
    assert len(once) == len({row["order_id"] for row in rows})
    assert as_bag(stream.add(rows).current_orders().collect()) == once
    assert as_bag(stream.run(f"{stream.work}/checkpoint").current_orders().collect()) == once


def test_an_order_moving_out_of_cleaning_leaves_its_account(spark, orders_table):
    row = orders_table.slice(0, 1).to_pylist()[0]
    stream = _Stream(spark, [row])
    assert stream.tables.account_activity().count() == 1
    tables = stream.add([_newer(row, order_purchase_timestamp="31/12/2017 10:00")])
    assert tables.account_activity().count() == 0
    assert [r.reason for r in tables.quarantine().collect()] == ["unparseable_purchase_time"]
    assert tables.cleaned_orders().count() == 0


def test_monthly_counts_survive_a_restart(spark, sf001, orders_table):
    work = scratch_dir("stream-")
    source = f"{work}/exports"
    _write_parts(orders_table.slice(0, 2000), source, 2)
    args = (spark, source, f"{work}/counts", f"{work}/checkpoint")
    stream_orders.run_monthly_order_counts(*args, max_files_per_trigger=1)
    _write_parts(orders_table.slice(2000), source, 2, start=2)
    got = stream_orders.run_monthly_order_counts(*args, max_files_per_trigger=1)
    expected = duckdb_over(sf001).execute(reference_sql("stream_monthly_order_counts")).fetchall()
    assert as_bag(got.collect()) == as_bag(expected)


def test_payment_streams_ignore_copies_arriving_later(spark, sf001, batch):
    work = scratch_dir("stream-")
    source = f"{work}/payments"
    payments = pq.read_table(f"{sf001}/order_payments.parquet")
    _write_parts(payments, source, 3)
    _write_parts(payments.slice(0, 1500), source, 1, start=3)
    mix = stream_payments.run_payment_mix(spark, source, f"{work}/mix", f"{work}/ck-mix", max_files_per_trigger=1)
    assert as_bag(mix.collect()) == as_bag(reports.payment_mix(batch.cleaned_payments).collect())
    places = stream_payments.order_places(batch.order_facts, batch.buyer_rows)
    sales = stream_payments.run_state_sales(
        spark, source, places, f"{work}/sales", f"{work}/ck-sales", max_files_per_trigger=1
    )
    expected = reports.spend_by_state(batch.order_facts, batch.cleaned_payments, batch.buyer_rows)
    assert as_bag(sales.collect()) == as_bag(expected.collect())


def _day_bounds(frame: pd.DataFrame, lateness=pd.Timedelta(days=3)):
    """Per purchase day: distinct orders of on-time rows and of all counting rows.

    A row is on time when its purchase time is at least the largest purchase
    time among counting rows exported strictly before it, minus the lateness.
    """
    text = frame["order_purchase_timestamp"].str.strip()
    ok = text.str.match(TIMESTAMP_SHAPE.strip("^$") + "$", na=False)
    ts = pd.to_datetime(text.where(ok), format="%Y-%m-%d %H:%M:%S", errors="coerce")
    inside = ts.between(pd.Timestamp("2016-01-01"), pd.Timestamp("2018-12-31"))
    frame = frame.assign(ts=ts.where(inside))
    per_export = frame.groupby("exported_at")["ts"].max().sort_index()
    earlier_max = per_export.cummax().shift(1)
    prev = frame["exported_at"].map(earlier_max)
    on_time = inside & (prev.isna() | (frame["ts"] >= prev - lateness))
    day = frame["ts"].dt.date
    low = frame[on_time].groupby(day[on_time])["order_id"].nunique()
    high = frame[inside].groupby(day[inside])["order_id"].nunique()
    return low, high


def test_watermarked_daily_counts_stay_within_their_bounds(spark, orders_table):
    work = scratch_dir("stream-")
    source = f"{work}/exports"
    _write_parts(orders_table, source, 6)
    closed = stream_orders.run_daily_orders_watermarked(
        spark, source, f"{work}/days", f"{work}/checkpoint", max_files_per_trigger=1
    )
    raw = spark.read.parquet(source)
    got = {r.purchase_day: r.order_count for r in stream_orders.flush_open_days(spark, closed, raw).collect()}
    low, high = _day_bounds(orders_table.to_pandas())
    assert set(got) == set(high.index)
    for day, count in got.items():
        assert low.get(day, 0) <= count <= high[day]


def test_an_order_moving_to_another_account_counts_only_there(spark, orders_table):
    rows = orders_table.slice(0, 50).to_pylist()
    stream = _Stream(spark, rows)
    first = rows[0]
    before = {r.customer_id: r.orders for r in stream.tables.account_activity().collect()}
    tables = stream.add([_newer(first, customer_id="f" * 32)])
    after = {r.customer_id: r.orders for r in tables.account_activity().collect()}
    assert after["f" * 32] == 1
    assert after.get(first["customer_id"], 0) == before[first["customer_id"]] - 1


def test_stream_jobs_resume_in_their_work_folder(spark, sf001):
    from marketlens import jobs

    work = scratch_dir("job-")
    first = as_bag(jobs.stream_monthly_order_counts(spark, sf001, work).collect())
    again = as_bag(jobs.stream_monthly_order_counts(spark, sf001, work).collect())
    assert first == again
    cleaned = as_bag(jobs.stream_clean_orders(spark, sf001, work + "/orders").collect())
    assert as_bag(jobs.stream_clean_orders(spark, sf001, work + "/orders").collect()) == cleaned


def test_watermarked_days_survive_a_restart_within_their_bounds(spark, orders_table):
    work = scratch_dir("stream-")
    source = f"{work}/exports"
    half = orders_table.num_rows // 2
    _write_parts(orders_table.slice(0, half), source, 3)
    args = (spark, source, f"{work}/days", f"{work}/checkpoint")
    stream_orders.run_daily_orders_watermarked(*args, max_files_per_trigger=1)
    _write_parts(orders_table.slice(half), source, 3, start=3)
    closed = stream_orders.run_daily_orders_watermarked(*args, max_files_per_trigger=1)
    days = closed.collect()
    assert len({r.purchase_day for r in days}) == len(days), "a closed day was appended twice"
    got = {r.purchase_day: r.order_count for r in
           stream_orders.flush_open_days(spark, closed, spark.read.parquet(source)).collect()}
    low, high = _day_bounds(orders_table.to_pandas())
    assert set(got) == set(high.index)
    assert all(low.get(day, 0) <= count <= high[day] for day, count in got.items())


def test_payment_mix_survives_a_restart(spark, sf001, batch):
    work = scratch_dir("stream-")
    source = f"{work}/payments"
    payments = pq.read_table(f"{sf001}/order_payments.parquet")
    _write_parts(payments.slice(0, 2000), source, 2)
    args = (spark, source, f"{work}/mix", f"{work}/ck")
    stream_payments.run_payment_mix(*args, max_files_per_trigger=1)
    _write_parts(payments.slice(2000), source, 2, start=2)
    _write_parts(payments.slice(0, 500), source, 1, start=4)
    mix = stream_payments.run_payment_mix(*args, max_files_per_trigger=1)
    assert as_bag(mix.collect()) == as_bag(reports.payment_mix(batch.cleaned_payments).collect())
