"""Closed product sets against every subset of small made-up baskets."""

import itertools
import random

import pytest

from shelfwise.operators import closed_sets
from shelfwise.plans import crosssell
from tests.tiny import line, sale, write_extract


def _expected(baskets, least):
    items = sorted(set().union(*baskets))
    found = {}
    for size in range(1, len(items) + 1):
        for chosen in itertools.combinations(items, size):
            holding = [b for b in baskets if set(chosen) <= b]
            if len(holding) >= least and set.intersection(*holding) == set(chosen):
                found[chosen] = len(holding)
    return found


@pytest.mark.parametrize("cells", [0, 50, 10**6])  # joins only, both ways, tasks only
def test_each_closed_set_comes_once_with_its_count(spark, monkeypatch, cells):
    monkeypatch.setattr(closed_sets, "CELLS", cells)
    rng = random.Random(3)
    for shared in (set(), {4, 9}):
        baskets = [shared | {i for i in range(1, 10) if rng.random() < 0.5} or {1} for _ in range(14)]
        rows = spark.createDataFrame([(b, i) for b, items in enumerate(baskets) for i in items], "basket long, item long")
        got = [(tuple(r["items"]), r.freq) for r in closed_sets.closed_sets(rows, "basket", "item", 3).collect()]
        assert sorted(got) == sorted(_expected(baskets, 3).items())


def test_no_baskets(spark):
    assert closed_sets.closed_sets(spark.createDataFrame([], "basket long, item long"), "basket", "item", 1).count() == 0


def test_customers_with_the_same_products_give_one_set(spark):
    bought = {1: [21, 22, 23], 2: [21, 22, 23], 3: [21, 24]}
    popular = [(100 + i, p) for i in range(3) for p in range(1, 11)]  # ten products on most lines, left out
    sales = [sale(c, c, "2025-03-01 10:00") for c in bought] + [sale(100 + i, None, "2025-03-01 10:00") for i in range(3)]
    lines = [line(i, s, p) for i, (s, p) in enumerate([(c, p) for c, items in bought.items() for p in items] + popular + popular)]
    root = write_extract(spark, {"sale_orders": sales, "order_lines": lines})
    got = sorted((r["items"], r.freq) for r in crosssell.frequent_itemsets(spark, root, min_support=0.5).collect())
    assert got == [([21], 3), ([21, 22, 23], 2)]
