"""marketlens: marketplace sales analytics on Apache Spark.

Cleans a marketplace's raw exports (buyer accounts, order exports, payments
and order lines), reports sales by place, time, product and payment method,
scores customers by recency, frequency and monetary value, clusters and
classifies them, fits per-state sales trend lines and keeps the cleaned
tables current while exports stream in.
"""

__version__ = "0.1.0"
