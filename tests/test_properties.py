"""Property checks of the text functions against plain-Python references on generated strings."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions import fold_text, parse_timestamp

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def reference_parse(text):
    if text is None:
        return None
    stripped = text.strip()
    if not SHAPE.fullmatch(stripped):
        return None
    try:
        return dt.datetime.strptime(stripped, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def reference_fold(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
    return " ".join(stripped.lower().split())


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
timestamp_like = st.builds(
    lambda y, mo, d, h, mi, s, sep, pad: f"{pad}{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{pad}",
    st.integers(min_value=1, max_value=2100), digits, digits, digits, digits, digits,
    st.sampled_from([" ", "T", "  "]), st.sampled_from(["", " ", "  "]),
)
texts = st.one_of(st.none(), timestamp_like, st.text(max_size=25))


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_timestamp_matches_the_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(parse_timestamp("v").alias("t")).collect()]
    assert got == [reference_parse(v) for v in values]


city_chars = st.sampled_from(list("aAeEoOcCnN sS-'") + ["é", "É", "ã", "ç", "ô", "é", "ã", "\t", "  "])
cities = st.one_of(st.none(), st.lists(city_chars, max_size=20).map("".join))


@settings(max_examples=30, deadline=None)
@given(st.lists(cities, min_size=1, max_size=30))
def test_fold_text_matches_the_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.k for r in df.select(fold_text("v").alias("k")).collect()]
    assert got == [reference_fold(v) for v in values]


def reference_bin(value, edges):
    if value is None:
        return 0
    for i in range(len(edges) - 1):
        if edges[i] <= value < edges[i + 1]:
            return i + 1
    return 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=12000)), min_size=1, max_size=40))
def test_bin_scores_match_the_reference(spark, values):
    from marketlens.config import FREQUENCY_EDGES, MONETARY_EDGES, RECENCY_EDGES
    from marketlens.functions import bin_score

    df = spark.createDataFrame([(v,) for v in values], "v long")
    for edges in (RECENCY_EDGES, FREQUENCY_EDGES, MONETARY_EDGES):
        got = [r.s for r in df.select(bin_score("v", edges).alias("s")).collect()]
        assert got == [reference_bin(v, edges) for v in values]
