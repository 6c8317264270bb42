"""Repair of buyer accounts' places, so that reports by place count each place once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalar import trim_white_space
from marketlens.functions.text import fold_text
from marketlens.sources.sql import run_sql

# The most frequent value of a column among accounts with the same postal prefix. The window
# holds one row per prefix and spelling, not one per account.
_USUAL = """
SELECT postal_prefix, {column} AS usual_{column}
FROM (
    SELECT postal_prefix, {column}, row_number() OVER (PARTITION BY postal_prefix ORDER BY count(*) DESC, {column}) AS place
    FROM clean_places
    WHERE postal_prefix IS NOT NULL AND {column} IS NOT NULL
    GROUP BY postal_prefix, {column}
)
WHERE place = 1
"""

_REPAIRED = f"""
WITH usual_states AS ({_USUAL.format(column="state")}),
     usual_cities AS ({_USUAL.format(column="city")})
SELECT customer_id, customer_unique_id, p.postal_prefix,
       coalesce(city, usual_city) AS city,
       coalesce(state, usual_state) AS state,
       state IS NULL AND usual_state IS NOT NULL AS state_filled,
       city IS NULL AND usual_city IS NOT NULL AS city_filled
FROM clean_places p
LEFT JOIN usual_states s ON p.postal_prefix = s.postal_prefix
LEFT JOIN usual_cities c ON p.postal_prefix = c.postal_prefix
"""


def clean_places(buyer_rows: DataFrame) -> DataFrame:
    """Postal prefix, city and state of every account in one spelling each; null where unusable.

    City names are folded once per stored spelling.
    """
    postal, state = trim_white_space("customer_zip_code_prefix"), F.upper(trim_white_space("customer_state"))
    spellings = buyer_rows.select("customer_city").distinct().select(
        "customer_city", F.nullif(fold_text("customer_city"), F.lit("")).alias("city")
    )
    return buyer_rows.join(spellings, "customer_city", "left").select(
        "customer_id", "customer_unique_id",
        F.when(postal.rlike("^[0-9]{1,5}$"), F.lpad(postal, 5, "0")).alias("postal_prefix"),
        "city",
        F.when(state.rlike("^[A-Z]{2}$"), state).alias("state"),
    )


def repaired_buyer_places(places: DataFrame) -> DataFrame:
    """Fill missing states and cities with the most frequent ones of the same postal prefix.

    ``places`` comes from :func:`clean_places` and is read three times, so it should
    be a stored table. Ties go to the first value in code-point order.
    """
    return run_sql(places.sparkSession, {"clean_places": places}, _REPAIRED)
