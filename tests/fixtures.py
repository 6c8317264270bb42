"""Small hand-made marketplace tables with the edge cases the cleaning and scoring rules pin.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from marketlens import schemas
from marketlens.plans.prepared import Prepared

EXPORTED = dt.datetime(2019, 1, 1)

BUYERS = [
    ("c1", "u1", "01001", "sao paulo", "SP"),
    ("c2", "u2", "13001", "campinas", "SP"),
    ("c3", "u3", "20001", "rio de janeiro", "RJ"),
    ("c4", "u4", "69001", "manaus", "AM"),
    ("c5", "u5", "30001", "belo horizonte", "MG"),
    ("c6", "u6", "24001", "niteroi", "RJ"),
    ("c7", "u7", "90001", "porto alegre", "RS"),
]

ORDERS = [
    ("o1", "c1", "delivered", "2018-12-01 10:00:00"),
    ("o2", "c2", "canceled", "2017-12-31 00:00:00"),
    ("o3", "c3", "delivered", "2018-12-31 00:00:00"),
    ("o4", "c6", "delivered", "2018-12-31 00:00:01"),
    ("o5", "c6", "delivered", "not-a-date"),
    ("o6", "c4", "shipped", "2018-06-01 12:00:00"),
    ("o7", "c1", "delivered", "2016-01-01 00:00:00"),
    ("o8", "c7", "delivered", "2018-10-02 00:00:00"),
]

PAYMENTS = [
    ("o1", 1, "credit_card", 3, 60.00),
    ("o1", 2, "voucher", 1, 40.00),
    ("o2", 1, "boleto", 1, 1000.00),
    ("o3", 1, "credit_card", 0, 80.00),
    ("o3", 2, "voucher", 1, 0.00),
    ("o4", 1, "credit_card", 1, 30.00),
    ("o6", 1, "credit_card", 10, 700.00),
    ("o6", 2, "voucher", 1, 200.00),
    ("o6", 3, "voucher", 1, 100.00),
    ("o7", 1, "boleto", 1, 9900.00),
    ("o8", 1, "credit_card", 2, 500.00),
]

LINES = [
    ("o1", 1, "p1", "s1", None, 90.00, 5.0),
    ("o2", 1, "p2", "s1", None, 400.00, 5.0),
    ("o2", 2, "p2", "s1", None, 500.00, 5.0),
    ("o3", 1, "p1", "s2", None, 70.00, 5.0),
    ("o4", 1, "p3", "s2", None, 25.00, 5.0),
    ("o6", 1, "p3", "s3", None, 950.00, 5.0),
]

POPULATION = [("SP", 2000000), ("RJ", 500000), ("MG", 1000000)]


def order_rows(orders=ORDERS, exported=EXPORTED):
    return [(o, c, s, ts, None, None, None, None, exported) for o, c, s, ts in orders]


def prepared(spark, orders=None, payments=PAYMENTS, buyers=BUYERS, lines=LINES, config=None) -> Prepared:
    kwargs = {} if config is None else {"config": config}
    return Prepared.from_frames(
        spark,
        spark.createDataFrame(buyers, schemas.BUYERS),
        spark.createDataFrame(orders if orders is not None else order_rows(), schemas.PURCHASE_ORDERS),
        spark.createDataFrame(payments, schemas.ORDER_PAYMENTS),
        spark.createDataFrame(lines, schemas.ORDER_LINES),
        spark.createDataFrame(POPULATION, schemas.STATE_POPULATION),
        **kwargs,
    )


def empty(spark, schema: T.StructType):
    return spark.createDataFrame([], schema)
