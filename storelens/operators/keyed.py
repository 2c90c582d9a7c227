"""A large table stored by ranges of a numeric key, for lookups of a few keys at a time.

Keys that are asked for together, such as this week's orders, mostly lie close
together.  A lookup then reads the few folders that hold them, not the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.settle import settle
from storelens.session import new_work_folder

RANGES = 500


class KeyedTable:
    """The table stored at ``path`` by ranges of ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.rows, self.key = spark.read.parquet(path), key
        first = self.rows.select("_width").first()
        self.width = first[0] if first else 1

    @classmethod
    def write(cls, df: DataFrame, key: str, path: str | None = None, ranges: int = RANGES) -> KeyedTable:
        """Store ``df`` in at most ``ranges`` + 1 folders of equally wide ranges of ``key``,
        by default below the shared folder.  Rows with a null key are left out."""
        path = path or new_work_folder(df.sparkSession, f"by-{key}")
        low, high = df.agg(F.min(key), F.max(key)).first()
        width = 1 if low is None else (high - low) // ranges + 1
        df.where(F.col(key).isNotNull()).withColumns({
            "_width": F.lit(width).cast("bigint"), "_range": _range(key, width)}).repartition(
            "_range").write.partitionBy("_width", "_range").parquet(path)
        return cls(df.sparkSession, path, key) if low is not None else _Empty(df, key)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The stored rows whose key occurs in the column of that name of ``keys``.

        Only the numbers of the ranges to read, a bounded list, reach the driver.
        """
        wanted = settle(keys.select(self.key).distinct(), "keys")
        ranges = [r[0] for r in wanted.select(_range(self.key, self.width)).distinct().collect()]
        found = self.rows.where(F.col("_range").isin([r for r in ranges if r is not None]))
        return found.join(wanted, self.key, "left_semi").drop("_width", "_range")


class _Empty(KeyedTable):
    """A table without rows, which has no folders to read."""

    def __init__(self, df: DataFrame, key: str):
        self.rows, self.key = df.limit(0), key

    def lookup(self, keys: DataFrame) -> DataFrame:
        return self.rows


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / F.lit(width).cast("decimal(20,0)")).cast("bigint")
