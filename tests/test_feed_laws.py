"""Laws of the shipment change-feed merge, checked on generated version lists."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storelens import model
from storelens.operators.versions import latest_version
from storelens.plans import loading

BASE = dt.datetime(2025, 1, 1)
STATUSES = ["In Warehouse", "Picked", "In Transit", "Delivered", "Returned"]


@st.composite
def feeds(draw):
    """Versions of a few shipments with distinct update times per shipment, some
    repeated as exact copies, in any order, cut into batches anywhere."""
    rows = []
    for sid in range(draw(st.integers(1, 4))):
        hours = draw(st.lists(st.integers(0, 50), min_size=1, max_size=5, unique=True))
        for h in hours:
            delivered = draw(st.booleans())
            rows.append((sid, 100 + sid, draw(st.integers(1, 3)), draw(st.sampled_from(STATUSES)),
                         BASE, BASE + dt.timedelta(hours=h),
                         BASE + dt.timedelta(hours=h) if delivered else None))
    rows += draw(st.lists(st.sampled_from(rows), max_size=3))          # re-sent copies
    rows = draw(st.permutations(rows))
    cut = draw(st.integers(0, len(rows)))
    return rows, cut


def newest(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[5] > best[r[0]][5]:
            best[r[0]] = r
    return sorted(best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds())
def test_merge_is_order_and_batch_independent_and_idempotent(spark, feed):
    rows, cut = feed
    schema = model.SCHEMAS["shipments"]
    first = spark.createDataFrame(rows[:cut], schema)
    second = spark.createDataFrame(rows[cut:], schema)
    merged = loading.merge_shipments(loading.merge_shipments(None, first), second)
    got = sorted(map(tuple, merged.collect()))
    assert got == newest(rows)
    again = loading.merge_shipments(merged, second)
    assert sorted(map(tuple, again.collect())) == got


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds())
def test_latest_version_of_selected_columns_agrees(spark, feed):
    rows, _ = feed
    df = spark.createDataFrame(rows, model.SCHEMAS["shipments"])
    narrow = latest_version(df, ["shipment_id"], "updated_at",
                            ["shipment_id", "created_at", "delivered_at"])
    want = [(r[0], r[4], r[5], r[6]) for r in newest(rows)]
    assert sorted(map(tuple, narrow.collect())) == want
