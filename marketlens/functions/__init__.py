"""Column-level functions: time parsing, calendar parts, scores, labels and formats.

Everything here returns a Spark ``Column`` built from ``pyspark.sql.functions``,
so it runs inside whole-stage code generation.
"""

from marketlens.functions.scalar import (
    add_calendar_columns,
    bin_score,
    days_since,
    equals_flag,
    format_amount,
    format_count,
    month_index,
    month_label,
    parse_timestamp,
    round_measure,
    scaled_ratio,
    threshold_label,
)
from marketlens.functions.text import fold_text

__all__ = [
    "add_calendar_columns",
    "bin_score",
    "days_since",
    "equals_flag",
    "fold_text",
    "format_amount",
    "format_count",
    "month_index",
    "month_label",
    "parse_timestamp",
    "round_measure",
    "scaled_ratio",
    "threshold_label",
]
