"""Stock transfers against serving one shortage after another."""

import random
from collections import defaultdict

import pytest

from storelens import jobs


def served_in_turn(rows) -> set[tuple]:
    over, moved = defaultdict(dict), set()
    for product, warehouse, held, threshold in rows:
        if held is not None:
            over[product][warehouse] = held - threshold
    for product, positions in over.items():
        senders = sorted(([w, n] for w, n in positions.items() if n > 0), key=lambda s: (-s[1], s[0]))
        for receiver, lack in sorted(((w, -n) for w, n in positions.items() if n < 0), key=lambda r: (-r[1], r[0])):
            for sender in senders:
                if units := min(lack, sender[1]):
                    moved.add((product, sender[0], receiver, units))
                    lack, sender[1] = lack - units, sender[1] - units
    return moved


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_transfers_on_the_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in ("inventory", "products", "warehouses")}
    products, warehouses = ({r[0] for r in tables[n]} for n in ("products", "warehouses"))
    rows = {tuple(r)[:4] for r in tables["inventory"] if r[0] in products and r[1] in warehouses}
    got = [tuple(r) for r in jobs.stock_transfer_plan(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == served_in_turn(rows)
