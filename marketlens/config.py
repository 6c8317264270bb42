"""Run parameters of the analytics jobs.

Every job takes an :class:`AnalysisConfig`; the defaults are the values the
marketplace reports have always used, so a job run without arguments
reproduces the historical numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Bin edges of the RFM scores, as lower-inclusive [lo, hi) intervals; a value
# in the i-th interval scores i + 1 and a value outside every interval scores 0.
RECENCY_EDGES = (-1, 30, 60, 90, 180, 365)
FREQUENCY_EDGES = (-1, 1, 2, 3, 5, 30)
MONETARY_EDGES = (-1, 100, 250, 500, 1000, 10000)

# Value segments by total RFM score: (minimum score, label), checked top down;
# anything below the last minimum gets DEFAULT_SEGMENT.
SEGMENT_THRESHOLDS = (
    (13, "high_value"),
    (10, "potential_high_value"),
    (7, "general_value"),
)
DEFAULT_SEGMENT = "low_value"


@dataclass(frozen=True)
class AnalysisConfig:
    """Date range, scoring edges and model settings of one run."""

    # Purchases between these two instants, both included, are analysed. The
    # end is midnight, so almost all of its day falls outside the range.
    start: str = "2016-01-01 00:00:00"
    end: str = "2018-12-31 00:00:00"
    # Recency is measured up to this instant.
    as_of: str = "2018-12-31 00:00:00"
    # The purchase classifier predicts whether the last purchase fell in this year.
    target_year: int = 2018
    seed: int = 42
    test_fraction: float = 0.2
    clusters: int = 3
    kmeans_max_iter: int = 300
    min_trend_points: int = 3
    recency_edges: tuple = RECENCY_EDGES
    frequency_edges: tuple = FREQUENCY_EDGES
    monetary_edges: tuple = MONETARY_EDGES
    segment_thresholds: tuple = SEGMENT_THRESHOLDS
    default_segment: str = DEFAULT_SEGMENT
    # State preselected in the dashboard's regional panel.
    default_state: str = "SP"
    # Options that correct two quirks of the historical RFM table.
    distinct_orders: bool = False
    recent_is_best: bool = False
    extra: dict = field(default_factory=dict)

    def with_options(self, **changes) -> "AnalysisConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = AnalysisConfig()
