"""Collapsing re-sent rows.

Extracts may deliver the same row more than once.  When rows that share a key
are promised to be exact copies, keeping one row per key is both cheaper and
equal to a full-row ``distinct``: the shuffle hashes one column instead of all
of them, and the partial aggregate before the shuffle drops copies that sit in
the same input split, so even a row re-sent a huge number of times costs one
row per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``; rows sharing a key must be exact copies."""
    return df.dropDuplicates(list(key))


def one_per_row(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Collapse exact repeated rows.

    With ``key`` given, rows equal in ``key`` are promised to be copies, so
    grouping by the key alone gives the same result as a full-row distinct.
    """
    if key:
        return df.dropDuplicates(list(key))
    return df.distinct()
