"""Text folding for grouping place names that differ only in spelling details."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfkd(texts: pd.Series) -> pd.Series:
    # Spark SQL has no Unicode normalisation function; pandas normalises a
    # whole Arrow batch at once.
    return texts.str.normalize("NFKD")


def fold_text(c) -> Column:
    """Fold case, accents and spacing: NFKD, drop combining marks, lower-case,
    trim and collapse inner white space to one space. Null stays null.

    Only the decomposition runs in Python; the rest stays in the JVM. Callers
    should apply it to distinct values, not to every row.
    """
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(_nfkd(col), r"\p{M}+", "")
    collapsed = F.regexp_replace(F.lower(stripped), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
