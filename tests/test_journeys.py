"""Product sequences against every sequence that made-up customers could follow."""

import datetime as dt
import itertools
import random

import pytest

from shelfwise.operators import busy
from shelfwise.plans import journeys
from tests.tiny import line, sale, write_extract


def _follows(visits, wanted, gap):
    """Whether visits (time, products) hold the wanted products one after another."""
    ends = [t for t, items in visits if wanted[0] in items]
    for product in wanted[1:]:
        ends = [t for t, items in visits if product in items and any(0 < t - e <= gap for e in ends)]
    return bool(ends)


@pytest.mark.parametrize("limit", [3, 10_000])
def test_sequences_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(busy, "ROWS_PER_KEY", limit)
    rng = random.Random(8)
    customers = {c: sorted((rng.randint(0, 60), {rng.randint(1, 4) for _ in range(2)}) for _ in range(7)) for c in range(12)}
    day = lambda t: dt.datetime(2025, 1, 1) + dt.timedelta(days=t)
    rows = {(c, p, day(t)) for c, visits in customers.items() for t, items in visits for p in items}
    got = {tuple(r.products): r.customers for r in journeys.journeys(spark.createDataFrame(list(rows), "customer_id long, product_id long, sale_ts timestamp_ntz"), 7, 10).collect()}
    want = {}
    for length in (2, 3, 4, 5):
        for wanted in itertools.product(range(1, 5), repeat=length):
            number = sum(_follows(v, wanted, 10) for v in customers.values())
            if number >= 7:
                want[wanted] = number
    assert got == want and max(map(len, want)) > 2


def test_gaps_longer_than_the_limit_end_a_sequence(spark):
    root = write_extract(spark, {
        "sale_orders": [sale(1, 7, "2025-01-01 10:00"), sale(2, 7, "2025-01-11 10:00"), sale(3, 7, "2025-04-21 10:00")],
        "order_lines": [line(1, 1, 1), line(2, 1, 3), line(3, 2, 2), line(4, 3, 1), line(5, 3, 9, item_type="S")],
    })
    got = sorted((r.products, r.customers, r.share) for r in journeys.product_journeys(spark, root).collect())
    assert got == [([1, 2], 1, 1.0), ([3, 2], 1, 1.0)]


def test_purchases_are_shuffled_without_their_sequence(spark, monkeypatch):
    plans, found = [], journeys.with_latest

    def kept(rows, facts, *args, **options):
        plans.append((rows.dtypes, found(rows, facts, *args, **options)))
        return plans[-1][1]

    monkeypatch.setattr(journeys, "with_latest", kept)
    day = lambda d: dt.datetime(2025, 1, d)
    journeys.journeys(spark.createDataFrame([(1, 1, day(1)), (1, 2, day(2))], "customer_id long, product_id long, sale_ts timestamp_ntz"), 1, 10)
    for columns, latest in plans:
        assert not any(kind.startswith("array") for _, kind in columns)
        assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(longer") == 1
