"""The distributed rank equals Spark's window rank, on rows built here."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.operators.distinct import approx_distinct
from storelens.operators.ranking import rank_desc


def test_rank_matches_window_rank_with_ties_nulls_and_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        group = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])  # one group holds 2/3
        value = None if i % 41 == 0 else rnd.randint(-9, 40)            # many ties, some nulls
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "id int, g string, v int")
    got = rank_desc(rank_desc(df, "v", alias="overall"), "v", by=["g"],
                    alias="in_group")
    want = df.select(
        "id",
        F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("overall"),
        F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))
        .alias("in_group"))
    assert sorted(map(tuple, got.select("id", "overall", "in_group").collect())) == \
        sorted(map(tuple, want.collect()))


def test_distinct_count_is_exact_for_small_groups(spark):
    rows = ([("small", i % 97) for i in range(3000)] + [("big", i) for i in range(40000)]
            + [("none", None), ("some", None), ("some", 1)])
    df = spark.createDataFrame(rows, "g string, v int")
    got = dict(df.groupBy("g").agg(approx_distinct("v")).collect())
    big = got.pop("big")
    assert got == {"small": 97, "none": 0, "some": 1}
    assert abs(big - 40000) <= 2000
