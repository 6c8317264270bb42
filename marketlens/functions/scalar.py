"""Scalar column functions shared by the cleaning steps, reports and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text timestamps are accepted only in exactly this shape.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_LENGTH = 19
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c) -> Column:
    """Text without surrounding white space of any kind, tabs and no-break spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_timestamp(c) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    Surrounding white space is trimmed. Anything else - date-only, day-first,
    ``T``-separated, tokens such as ``NA`` or impossible calendar times such
    as ``2018-02-30`` - becomes null instead of failing the job.
    """
    text = _col(c)
    # Only text longer than the accepted shape can hold it after trimming.
    text = F.when(F.length(text) > TIMESTAMP_LENGTH, trim_white_space(text)).otherwise(text)
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast(T.TimestampNTZType()))


def add_calendar_columns(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Append ``year``, ``month``, ``day``, ``hour`` and ``weekday`` (Monday = 0)."""
    t = F.col(ts)
    return df.withColumns({
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "weekday": F.weekday(t),
    })


def days_since(ts, as_of: str) -> Column:
    """Whole days from ``ts`` to ``as_of``, rounded down (29 days 14 hours is 29)."""
    micros = F.timestamp_diff("MICROSECOND", _col(ts), F.lit(as_of).cast(T.TimestampNTZType()))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast(T.LongType())


def month_label(ts, padded: bool = True) -> Column:
    """``2017-01`` (padded) or ``2017-1`` (unpadded) for the month of ``ts``."""
    t = _col(ts)
    if padded:
        return F.date_format(t, "yyyy-MM")
    return F.concat_ws("-", F.year(t).cast("string"), F.month(t).cast("string"))


def month_index(year, month) -> Column:
    """A numeric month key, ``year * 12 + month``, that orders months in time."""
    return (_col(year) * 12 + _col(month)).cast(T.IntegerType())


def month_of_index(index) -> Column:
    """``2017-01`` for a month key of :func:`month_index`."""
    before = _col(index) - 1
    return F.format_string("%04d-%02d", F.floor(before / 12), before % 12 + 1)


def round_measure(c, digits: int = 2, half_even: bool = False) -> Column:
    """Round half away from zero, or half to even when asked."""
    return F.bround(_col(c), digits) if half_even else F.round(_col(c), digits)


def rounded_mean(total, count, digits: int = 2) -> Column:
    """``total / count`` rounded to ``digits`` decimals, halves away from zero, exactly.

    ``total`` must be an exact sum (integers, or decimals with at most
    ``digits`` decimals). The mean is rounded as a ratio of whole numbers -
    ``floor((2|t| + n) / 2n)`` in units of ``10^-digits`` - so a mean lying
    exactly on a half is never pushed to the wrong side by binary floating
    point. A zero count gives null.
    """
    whole = T.DecimalType(38, 0)
    units = (_col(total) * F.lit(10 ** digits)).cast(whole)
    n = _col(count).cast(whole)
    num = F.lit(2) * F.abs(units) + n
    den = F.lit(2) * n
    magnitude = ((num - F.pmod(num, den)) / den).cast(whole)
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed / F.lit(10 ** digits)).cast(T.DoubleType()))


def scaled_ratio(a, b, scale: float = 1_000_000.0) -> Column:
    """``a / b * scale`` in double precision; a zero or null divisor gives null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double")) * F.lit(scale)


def equals_flag(c, value) -> Column:
    """1 when ``c`` equals ``value``, 0 otherwise, including when ``c`` is null."""
    return F.coalesce((_col(c) == F.lit(value)).cast(T.IntegerType()), F.lit(0))


def bin_score(c, edges: Sequence) -> Column:
    """1-based position of the lower-inclusive bin ``[edges[i], edges[i+1])`` holding ``c``.

    Values below the first edge, at or above the last edge, or null score 0.
    """
    value = _col(c)
    expr = None
    for i in range(len(edges) - 1):
        cond = (value >= F.lit(edges[i])) & (value < F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr.otherwise(F.lit(0)).cast(T.IntegerType())


def threshold_label(c, thresholds: Sequence, default: str) -> Column:
    """Label of the first ``(minimum, label)`` pair whose minimum ``c`` reaches."""
    value = _col(c)
    expr = None
    for minimum, label in thresholds:
        cond = value >= F.lit(minimum)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def format_count(c) -> Column:
    """Whole number with comma thousands separators, e.g. ``1,234,567``."""
    return F.format_number(_col(c).cast(T.DecimalType(38, 0)), 0)


def format_amount(c, digits: int = 2, prefix: str = "") -> Column:
    """Amount with comma thousands separators, fixed decimals and a prefix."""
    return F.concat(F.lit(prefix), F.format_number(_col(c), digits))
