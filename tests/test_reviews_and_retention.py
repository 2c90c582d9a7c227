"""Words of complaint and reorder scores; all reviews and orders are made up."""

from datetime import datetime, timedelta

import pytest

from storelens import jobs, model
from storelens.plans import retention, reviews

AS_OF = datetime(2025, 12, 1)


def test_words_of_complaint(spark):
    rows = [(1, "Bad J̌ack, bad!"), (2, "ǰack ́ x2y"), (5, "good jack"), (4, "BAD"), (3, "bad"), (1, None)]
    written = spark.createDataFrame([(i, 7, r, t) for i, (r, t) in enumerate(rows)] + [(90, 8, 1, "lost"), (91, None, 1, "lost")],
                                    "review_id long, product_id long, rating int, review_comment string")
    products = spark.createDataFrame([(7, 1)], "product_id long, department_id long")
    departments = spark.createDataFrame([(1, "Toys")], "department_id long, department_name string")
    got = {r.word: tuple(r)[3:] for r in reviews.complaint_words(written, products, departments).collect()}
    # "bad" is in half of the bad and half of the good reviews.
    assert got == {"ǰack": (2, 0, 1.0, 0.0), "x": (1, 0, 0.5, 0.0), "y": (1, 0, 0.5, 0.0)}


def order(id, customer, days_before, status="Delivered"):
    at = AS_OF - timedelta(days=days_before)
    return id, customer, at, at, status, 1


def scores(spark, rows, **options):
    lines = spark.createDataFrame([(r[0], r[0], 1, 2, None) for r in rows[::2]], model.SCHEMAS["orderitems"])
    orders = spark.createDataFrame(rows, model.SCHEMAS["customer_orders"])
    got = retention.reorder_scores(orders, lines, AS_OF, **{"days": 90, **options}).collect()
    assert len({r.customer_id for r in got}) == len(got)
    return {r.customer_id: r.score for r in got}


def test_regular_customers_score_higher_than_lapsed_ones(spark):
    rows = [order(100 * c + k, c, 20 * k + 5 if c % 2 else 500 + k) for c in range(60) for k in range(25)]
    got = scores(spark, rows)
    assert len(got) == 60 and min(got[c] for c in range(1, 60, 2)) > max(got[c] for c in range(0, 60, 2))
    later = [order(9000 + c, c, -c) for c in range(70)]
    cancelled = [order(9900, 99, 3, "cancelled")]
    assert scores(spark, rows + rows[:9] + later + cancelled) == pytest.approx(got)


def test_without_earlier_periods_everyone_scores_alike(spark):
    assert scores(spark, [order(1, 1, 3), order(2, 2, 4)]) == {1: 0.5, 2: 0.5}
    assert scores(spark, []) == {}


def test_scores_predict_the_next_orders(spark, sf001):
    got = {r.customer_id: r.score for r in jobs.customer_reorder_scores(spark, sf001).collect()}
    came = {r.customer_id for r in spark.read.parquet(f"{sf001}/customer_orders.parquet").where(
        "lower(current_status) <> 'cancelled' AND created_at >= '2025-12-01' AND created_at < '2026-03-01'").collect()}
    pairs = [(got[a] > got[b]) + (got[a] == got[b]) / 2 for a in got.keys() & came for b in got.keys() - came]
    assert sum(pairs) / len(pairs) > 0.58
