"""Write an intermediate result once to the shared folder and read it back.

The table that comes back has no lineage, so a lost executor costs a re-read
instead of a recomputation, and Spark knows its size in bytes, so a later join
broadcasts it only when it measures below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storelens.session import new_work_folder


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table below ``spark.checkpoint.dir``."""
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)  # smaller than the default; read once or twice
    return df.sparkSession.read.schema(df.schema).parquet(folder)
