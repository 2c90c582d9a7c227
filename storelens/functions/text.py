"""Text normalisation helpers.

Spark has no built-in Unicode normalisation, so composing decomposed
characters (``u`` + combining diaeresis -> ``ü``) runs as a vectorised pandas
UDF: one Arrow batch per call, a few thousand values at a time.  The UDF body
is self-contained so that executors need nothing but the standard library.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_fold_udf():
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(
            lambda v: unicodedata.normalize("NFC", v).strip().lower(), na_action="ignore"
        )

    return F.pandas_udf(fold, T.StringType())


def folded_text(c: str | Column) -> Column:
    """Text in composed form (NFC), without surrounding white space, lower case."""
    return _make_fold_udf()(F.col(c) if isinstance(c, str) else c)


def composed_lower(c: str | Column) -> Column:
    """Text in lower case and composed form (NFC)."""
    @F.pandas_udf(T.StringType())
    def compose(values: pd.Series) -> pd.Series:
        import unicodedata

        # Some letters have a composed form in lower case only, so case comes first.
        return values.map(lambda v: unicodedata.normalize("NFC", v.lower()), na_action="ignore")

    return compose(F.col(c) if isinstance(c, str) else c)


def trimmed_lower(c: str | Column) -> Column:
    """Text without surrounding white space, in lower case (JVM-side)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
