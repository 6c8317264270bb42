"""Cleaning of the raw exports.

All reductions here - latest export per order, one row per buyer account,
distinct payments and lines - are aggregations with a map-side partial step,
so a key holding a large share of the rows is reduced on the map side before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.functions.scalar import add_calendar_columns, parse_timestamp, trim_white_space
from marketlens.schemas import MONEY, TIME_COLUMNS

CALENDAR_COLUMNS = ("year", "month", "day", "hour", "weekday")

MISSING_PURCHASE_TIME = "missing_purchase_time"
UNPARSEABLE_PURCHASE_TIME = "unparseable_purchase_time"
OUT_OF_RANGE = "out_of_range"


def _ntz(value: str):
    return F.lit(value).cast(T.TimestampNTZType())


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (an upsert).

    Implemented as ``max`` over a struct led by ``version``, which Spark
    aggregates partially before the shuffle. Rows tied on key and version
    must be identical for the winner to be unique.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in others])).alias("__row")
    return df.groupBy(*keys).agg(packed).select(
        *[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in [version, *others]]
    ).select(*df.columns)


def least_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order`` columns, nulls last, text by code point.

    Columns not named in ``order`` follow as final tie-breakers, so the choice
    is deterministic whatever the partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for c in [*order, *rest]:
        fields += [F.col(c).isNull().alias(f"__null_{c}"), F.col(c).alias(c)]
    packed = F.min(F.struct(*fields)).alias("__row")
    return df.groupBy(*keys).agg(packed).select(
        *[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in [*order, *rest]]
    ).select(*df.columns)


def current_orders(purchase_orders: DataFrame) -> DataFrame:
    """Merge every export of every order into one current row: the latest export wins."""
    return latest_per_key(purchase_orders, ["order_id"], "exported_at")


def buyer_dimension(buyers: DataFrame) -> DataFrame:
    """One row per buyer account, values exactly as stored.

    When an account was exported with different values, the row with the least
    (state, city, postal prefix, person id) is kept.
    """
    order = [
        c
        for c in ("customer_state", "customer_city", "customer_zip_code_prefix", "customer_unique_id")
        if c in buyers.columns
    ]
    return least_per_key(buyers, ["customer_id"], order)


def coerce_timestamps(df: DataFrame, cols: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Parse text time columns strictly into ``timestamp_ntz``; bad text becomes null."""
    types = dict(df.dtypes)
    casts = {}
    for c in cols:
        if c not in types:
            continue
        if types[c] == "string":
            casts[c] = parse_timestamp(c)
        elif types[c] != "timestamp_ntz":
            casts[c] = F.col(c).cast(T.TimestampNTZType())
    return df.withColumns(casts) if casts else df


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def filter_time_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Keep rows whose timestamp lies in ``[start, end]``; both bounds are instants."""
    return df.where(F.col(col).between(_ntz(start), _ntz(end)))


def rejection_reason(raw_purchase, parsed_purchase, config: AnalysisConfig = DEFAULT_CONFIG):
    """Why cleaning drops an order, or null when it is kept."""
    blank = raw_purchase.isNull() | (trim_white_space(raw_purchase.cast("string")) == "")
    in_range = parsed_purchase.between(_ntz(config.start), _ntz(config.end))
    return F.when(
        parsed_purchase.isNull(), F.when(blank, F.lit(MISSING_PURCHASE_TIME)).otherwise(F.lit(UNPARSEABLE_PURCHASE_TIME))
    ).when(~in_range, F.lit(OUT_OF_RANGE))


def classify_orders(current: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current orders with parsed times, calendar columns and ``reject_reason``."""
    raw = F.col("order_purchase_timestamp")
    is_text = dict(current.dtypes)["order_purchase_timestamp"] == "string"
    parsed = parse_timestamp(raw) if is_text else raw.cast(T.TimestampNTZType())
    flagged = current.withColumns({
        "raw_purchase_time": raw.cast("string"),
        "reject_reason": rejection_reason(raw, parsed, config),
    })
    return add_calendar_columns(coerce_timestamps(flagged))


def clean_orders(current: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders with a valid purchase time inside the configured range, plus calendar columns.

    All five time columns are parsed; only the purchase time is required.
    """
    classified = classify_orders(current, config)
    return classified.where(F.col("reject_reason").isNull()).select(*current.columns, *CALENDAR_COLUMNS)


def rejected_orders(current: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The orders :func:`clean_orders` drops, with the raw purchase text and a reason."""
    classified = classify_orders(current, config)
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "order_id",
        "customer_id",
        F.col("raw_purchase_time").alias("order_purchase_timestamp"),
        F.col("reject_reason").alias("reason"),
    )


def clean_payments(payments: DataFrame, distinct_rows: bool = True) -> DataFrame:
    """Payments with a positive amount and a positive number of instalments.

    Null and NaN amounts fail (Spark orders NaN above every number, so it is
    excluded explicitly). Amounts become exact cents. Identical rows count
    once unless ``distinct_rows`` is off; filtering runs before the
    de-duplication so less data is shuffled. The de-duplication shuffles on
    every column, not on the order id, so an order with a huge number of
    payment rows is still spread over many tasks.
    """
    value = F.col("payment_value")
    positive = value > F.lit(0)
    if dict(payments.dtypes)["payment_value"] in ("double", "float"):
        positive = positive & ~F.isnan(value)
    kept = payments.where(positive & (F.col("payment_installments") > F.lit(0)))
    if distinct_rows:
        kept = kept.dropDuplicates()
    return kept.withColumn("payment_value", value.cast(MONEY))


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with identical rows once; otherwise uncleaned."""
    return order_lines.dropDuplicates()


def copied_rows(df: DataFrame) -> DataFrame:
    """The hashes (``row_hash``) that several rows of ``df`` have: those of all rows with an identical copy."""
    hashes = df.groupBy(F.xxhash64(*df.columns).alias("row_hash")).agg(F.count(F.lit(1)).alias("n"))
    return hashes.where("n > 1").select("row_hash")


def distinct_rows(df: DataFrame, copied: DataFrame) -> DataFrame:
    """Identical rows once, where few have copies: only those are shuffled, the others stay where they are.

    ``copied`` comes from :func:`copied_rows` and is sent to every task.
    """
    marked = df.withColumn("row_hash", F.xxhash64(*df.columns))
    alone = marked.join(F.broadcast(copied), "row_hash", "left_anti")
    repeated = marked.join(F.broadcast(copied), "row_hash", "left_semi").dropDuplicates()
    return alone.unionByName(repeated).drop("row_hash")


def fill_missing(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    return df.fillna(value, subset=list(cols))


def filter_equals(df: DataFrame, col: str, value=None) -> DataFrame:
    """Keep rows whose ``col`` equals ``value``; ``None`` means all rows."""
    return df if value is None else df.where(F.col(col) == F.lit(value))


def select_rename(df: DataFrame, mapping: dict) -> DataFrame:
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])
