"""Approximate distinct counts that are exact for small groups.

A theta sketch keeps the smallest hashes of a group's values: all of them while
they are few, so the count is exact, and a fixed number beyond that.  Each task
holds one sketch per group, whatever the group's size, and one pass is enough.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(column: str, kept: int = 14) -> Column:
    """Aggregate: the number of distinct values of ``column``, nulls left out.

    Exact for up to 2**``kept`` values.  Beyond, the standard error is
    1 / sqrt(2**``kept``), 0.8 % by default.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, kept)).cast("bigint")
