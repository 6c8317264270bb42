"""Every report, cleaning step and quality check against its reference SQL in DuckDB.

The SQL states each result independently of the Spark plan; both run over the
same raw tables, including the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from marketlens import jobs
from marketlens.plans.sql import available, reference_sql
from tests.conftest import as_bag, dataset_dirs, duckdb_over

BATCH_QUERIES = [name for name in available() if not name.startswith("stream_")]


@pytest.fixture(scope="module", params=dataset_dirs(), ids=os.path.basename)
def dataset(request):
    return request.param, duckdb_over(request.param)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    expected = con.execute(reference_sql(name)).fetchall()
    result = getattr(jobs, name)(spark, folder)
    columns = [d[0] for d in con.execute(reference_sql(name)).description]
    assert result.columns == columns
    assert as_bag(result.collect()) == as_bag(expected)


ORDERED = {
    "spend_by_state": ["customer_state"],
    "orders_by_status": ["order_status"],
    "payment_mix": ["payment_type"],
    "monthly_order_trend": ["year", "month"],
    "ranked_state_trends": ["customer_state", "year", "month"],
    "segment_distribution": ["customer_segment"],
}
