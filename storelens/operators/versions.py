"""Latest version per key for change feeds such as the shipment feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(df: DataFrame, columns: Sequence[str]) -> bool:
    types = {f.name: f.dataType for f in df.schema.fields}
    return all(isinstance(types[c], _FIXED_WIDTH)
               and not (isinstance(types[c], T.DecimalType) and types[c].precision > 18)
               for c in columns)


def latest_version(df: DataFrame, key: Sequence[str], version_col: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.

    ``columns`` limits the result to the columns a caller needs (all by
    default), so the scan reads only those.  Versions that share a key and a
    version value are exact copies, so any of them is the answer.

    The aggregate is partial on the map side, so a hot key costs one partial
    row per input split, not all of its versions.  When every column is
    fixed-width the choice is made per column with ``max_by``, which Spark runs
    as a hash aggregate; otherwise the greatest struct led by the version
    column is taken, a sort-based aggregate that also breaks any remaining tie
    by the other columns.
    """
    key = list(key)
    wanted = list(columns) if columns is not None else list(df.columns)
    others = [c for c in wanted if c not in key and c != version_col]
    out_cols = [c for c in wanted if c in key or c == version_col or c in others]
    if version_col not in out_cols:
        out_cols.append(version_col)
    if _fixed_width(df, others + [version_col]):
        aggs = [F.max(version_col).alias(version_col)] + [
            F.max_by(c, version_col).alias(c) for c in others]
        latest = df.groupBy(*key).agg(*aggs)
    else:
        best = F.max(F.struct(F.col(version_col), *[F.col(c) for c in others])).alias("_v")
        latest = df.groupBy(*key).agg(best).select(
            *key, *[F.col(f"_v.{c}").alias(c) for c in [version_col, *others]])
    order = [c for c in df.columns if c in set(key) | {version_col} | set(others)]
    return latest.select(*order)
