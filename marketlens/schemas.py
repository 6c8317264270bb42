"""Declared schemas of the marketplace's raw exports and a column check.

Exports are read with these schemas rather than inferred ones. Loaders check
that the required columns are present and keep any extra column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

BUYERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

PURCHASE_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TIME_COLUMNS]
    + [T.StructField("exported_at", T.TimestampNTZType())]
)

ORDER_PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", T.DoubleType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
])

STATE_POPULATION = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("population", T.LongType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
])

CATEGORY_NAMES = T.StructType([
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_category_name_english", T.StringType()),
])

RAW_TABLES = {
    "buyers": BUYERS,
    "purchase_orders": PURCHASE_ORDERS,
    "order_payments": ORDER_PAYMENTS,
    "order_lines": ORDER_LINES,
    "state_population": STATE_POPULATION,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
}

# Columns the jobs read from each table; other columns pass through untouched.
REQUIRED_COLUMNS = {name: tuple(schema.names) for name, schema in RAW_TABLES.items()}

# Money is handled as exact cents.
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)


class MissingColumnsError(ValueError):
    pass


def require_columns(df: DataFrame, columns, table: str = "table") -> DataFrame:
    """Fail early, naming the table, when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df
