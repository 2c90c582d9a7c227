"""Rank (ties share a rank and leave a gap) without gathering a group in one task.

A window ranks a whole group in one task, so one group with a large share of the
rows stalls the stage.  Here a group is first cut into bands of similar values,
some hundred per factor of ten.  Rows are ranked within their band, and the
number of rows in the group's higher bands, a small table of counts, is added.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bands per factor of e of a value's size.
BANDS = 64


def rank_desc(df: DataFrame, value: str, by: Sequence[str] = (), alias: str = "rank") -> DataFrame:
    """Add ``alias``: 1 + the number of rows of the same ``by`` group with a greater
    ``value``.  Nulls rank after every value."""
    by = list(by)
    number = F.col(value).cast("double")
    band = F.floor(F.signum(number) * F.log1p(F.abs(number)) * BANDS)
    banded = df.withColumn("_band", band)
    inside = Window.partitionBy("_band", *by).orderBy(F.col(value).desc_nulls_last())
    above = Window.partitionBy(*by).orderBy(F.col("_band").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = banded.groupBy("_band", *by).agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_band").alias("_b"), *[F.col(c).alias(f"_o_{c}") for c in by],
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    same = [F.col("_band").eqNullSafe(F.col("_b"))] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in by]
    ranked = banded.withColumn("_inside", F.rank().over(inside)).join(offsets, reduce(lambda a, b: a & b, same))
    return ranked.withColumn(alias, (F.col("_inside") + F.col("_above")).cast("int")).drop(
        "_band", "_inside", "_b", "_above", *[f"_o_{c}" for c in by])
