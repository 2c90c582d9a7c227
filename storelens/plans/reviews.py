"""What customers write about products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import composed_lower

# A letter, then letters and combining marks.
WORD = r"\p{L}[\p{L}\p{M}]*"
BAD_RATINGS = (1, 2)
GOOD_RATINGS = (4, 5)


def complaint_words(reviews: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Words found in a greater share of a department's bad reviews than of its good ones.

    ``reviews`` holds one row per review_id.  Those without a comment, with a
    middling rating or of an unknown product drop out.  A word counts once per
    review; letter case and decomposed accents don't matter.  Words are added up
    per task before the shuffle, and shares are compared as whole numbers.
    """
    rated = reviews.where(F.col("review_comment").isNotNull() & F.col("rating").isin(*BAD_RATINGS, *GOOD_RATINGS))
    bad = F.col("rating").isin(*BAD_RATINGS).cast("long")
    known = rated.select("product_id", "review_comment", bad.alias("bad"), (1 - bad).alias("good")) \
        .join(products.select("product_id", "department_id"), "product_id") \
        .join(departments.select("department_id", "department_name"), "department_id")
    totals = known.groupBy("department_id").agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    words = F.array_distinct(F.regexp_extract_all(composed_lower("review_comment"), F.lit(WORD), F.lit(0)))
    counts = known.select("department_id", "department_name", "bad", "good", F.explode(words).alias("word")) \
        .groupBy("department_id", "department_name", "word") \
        .agg(F.sum("bad").alias("bad_reviews"), F.sum("good").alias("good_reviews"))
    more_often = F.col("bad_reviews") * F.greatest("all_good", F.lit(1)) > F.col("good_reviews") * F.col("all_bad")
    return counts.join(totals, "department_id").where(more_often).select(
        "department_id", "department_name", "word", "bad_reviews", "good_reviews",
        (F.col("bad_reviews") / F.col("all_bad")).alias("bad_share"),
        (F.col("good_reviews") / F.greatest("all_good", F.lit(1))).alias("good_share"))
