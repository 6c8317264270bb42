"""The cleaned tables every report starts from, derived lazily from the raw exports.

Nothing here runs a Spark job: each property is a logical plan that Catalyst
optimises together with the report that uses it, so only the columns and rows
a report needs are read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.operators import cleaning
from marketlens.sources.population import population_dimension
from marketlens.sources.tables import RawTables, conform, load_raw_tables


ORDER_FACT_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "exported_at")


class Prepared:
    """Raw exports plus the cleaned tables derived from them.

    - ``current_orders``: the latest export of every order.
    - ``cleaned_orders``: current orders with a valid in-range purchase time,
      with calendar columns; ``rejected_orders`` is the rest, with a reason.
      ``order_facts`` is the same set of orders with only the columns reports
      use.
    - ``buyer_rows``: one row per buyer account.
    - ``cleaned_payments``: distinct payments with a positive amount and
      instalment count, as exact cents.
    - ``order_lines``: distinct order lines.
    """

    def __init__(self, spark: SparkSession, raw: RawTables, config: AnalysisConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.raw = raw
        self.config = config

    @classmethod
    def load(cls, spark: SparkSession, root: str, config: AnalysisConfig = DEFAULT_CONFIG) -> "Prepared":
        return cls(spark, load_raw_tables(spark, root), config)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        buyers: DataFrame,
        purchase_orders: DataFrame,
        order_payments: DataFrame,
        order_lines: DataFrame,
        state_population: DataFrame,
        config: AnalysisConfig = DEFAULT_CONFIG,
    ) -> "Prepared":
        raw = RawTables(
            spark,
            buyers=conform(buyers, "buyers"),
            purchase_orders=conform(purchase_orders, "purchase_orders"),
            order_payments=conform(order_payments, "order_payments"),
            order_lines=conform(order_lines, "order_lines"),
            state_population=conform(state_population, "state_population"),
        )
        return cls(spark, raw, config)

    def with_config(self, config: AnalysisConfig) -> "Prepared":
        return Prepared(self.spark, self.raw, config)

    @cached_property
    def current_orders(self) -> DataFrame:
        return cleaning.current_orders(self.raw.purchase_orders)

    @cached_property
    def cleaned_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.current_orders, self.config)

    @cached_property
    def order_facts(self) -> DataFrame:
        """Cleaned orders narrowed to the columns the reports read.

        The latest export per order is chosen with ``max`` over a struct of
        the row, and Catalyst cannot prune fields out of that struct. Choosing
        among narrow rows instead lets the scan read five of the export's
        columns; the winner is the same, since exports tied on
        ``exported_at`` are identical.
        """
        narrow = self.raw.purchase_orders.select(*ORDER_FACT_COLUMNS)
        return cleaning.clean_orders(cleaning.current_orders(narrow), self.config)

    @cached_property
    def rejected_orders(self) -> DataFrame:
        return cleaning.rejected_orders(self.current_orders, self.config)

    @cached_property
    def buyer_rows(self) -> DataFrame:
        return cleaning.buyer_dimension(self.raw.buyers)

    @cached_property
    def cleaned_payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw.order_payments)

    @cached_property
    def order_lines(self) -> DataFrame:
        return cleaning.distinct_lines(self.raw.order_lines)

    @cached_property
    def population(self) -> DataFrame:
        return population_dimension(self.spark, table=self.raw.state_population)
