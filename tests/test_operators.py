"""Shared operators against hand-computed values and brute force."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions import ts, whole_days
from shelfwise.operators import busy
from shelfwise.operators.asof import with_latest
from shelfwise.operators.prefix import running_total_desc
from shelfwise.operators.quantiles import quantile_scores
from shelfwise.operators.sequence import with_next
from shelfwise.operators.trailing import trailing_sum_before


def test_whole_days_floor_24h_spans(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_days("a", "b")).first()[0] == 0


def test_decile_scores_collapse_duplicate_edges(spark):
    values = [1, 1, 1, 1, 1, 1, 2, 2, 3, 10]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id int, v double")
    out = {r.id: (r.v_score, r.v_range) for r in quantile_scores(df, ["v"]).collect()}
    assert [out[i][0] for i in range(10)] == [1, 1, 1, 1, 1, 1, 2, 2, 4, 5]
    assert out[0][1] == "1.0-1.4" and out[9][1] == "3.7-10.0"


def test_decile_edges_match_numpy_linear_quantiles(spark):
    rng = random.Random(7)
    vals = [round(rng.uniform(-50, 500), 2) for _ in range(257)] + [3.0] * 40
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    edges = sorted(set(round(float(e), 6) for e in np.percentile(vals, [i * 10 for i in range(11)])))
    got = {r.id: r.v_score for r in quantile_scores(df, ["v"]).collect()}
    for i, v in enumerate(vals):
        assert got[i] == max(1, sum(1 for e in edges if e < v))


def test_constant_metric_scores_one(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(4)], "id int, v double")
    rows = quantile_scores(df, ["v"], reverse=("v",)).collect()
    assert {r.v_score for r in rows} == {1}


def test_with_next_equals_lead_with_a_hot_key(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(1 if i % 3 else rng.randint(2, 6), base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20)), i) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int")
    got = with_next(df, ["k"], ["t", "id"], F.to_date("t")).select("id", F.col("next.id").alias("nid"))
    want = df.select("id", F.lead("id").over(Window.partitionBy("k").orderBy("t", "id")).alias("nid"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("limit", [100, 10**6])
def test_latest_earlier_fact_matches_brute_force(spark, monkeypatch, limit, strict):
    monkeypatch.setattr(busy, "ROWS_PER_KEY", limit)
    rng = random.Random(5)
    hour = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * rng.randint(0, 60))
    rows = [(i, 1 if i % 3 else rng.randint(2, 6), hour()) for i in range(300)]
    facts = {(rng.randint(1, 5), hour()): i for i in range(40)}
    asked = spark.createDataFrame([*rows, (300, None, hour()), (301, 1, None)], "id int, k int, t timestamp_ntz")
    known = spark.createDataFrame([(k, t, v) for (k, t), v in facts.items()], "k int, t timestamp_ntz, v int")
    split = busy.busy_days(busy.busy_keys(asked.where("k is not null"), ["k"]), asked.where("t is not null").select(F.to_date("t")))
    assert (split is None) == (limit > 300)
    got = with_latest(asked, known, ["k"], "t", "v", "found", strict, split).select("id", "found")
    earlier = lambda k, t: [(at, v) for (key, at), v in facts.items() if key == k and (at < t or at == t and not strict)]
    assert sorted(map(tuple, got.collect())) == [(i, max(earlier(k, t), default=(None, None))[1]) for i, k, t in rows]


def test_keys_with_few_rows_are_shuffled_once_to_find_earlier_facts(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "k int, t timestamp_ntz")
    found = with_latest(rows, rows.withColumn("v", F.lit(1)), ["k"], "t", "v", "found")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_running_total_desc_equals_global_window(spark):
    rng = random.Random(11)
    rows = [(i, str(rng.choice([0, -3, 5, 5, 12.5, 1000, 0.01, rng.randint(-100, 10**6) / 100]))) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, v string").withColumn("v", F.col("v").cast("decimal(18,2)"))
    got = running_total_desc(df, "v", "id", "run").select("id", "run")
    w = Window.orderBy(F.desc("v"), "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("run"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_trailing_sum_before_equals_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 5, 1)
    rows = []
    for i in range(500):
        k = 1 if i % 2 else rng.randint(2, 4)
        when = base + dt.timedelta(hours=rng.randint(0, 24 * 50))
        rows.append((k, when, float(rng.randint(1, 9))))
    rows.append((1, rows[0][1], 4.0))  # an event at exactly the same instant
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, q double")
    targets = df.where(F.col("t") >= F.lit("2025-06-05").cast("timestamp_ntz"))
    got = {(r.k, r.t): (float(r.tr_sum), r.tr_count) for r in trailing_sum_before(df, targets, "k", "t", "q", 30).collect()}
    for k, when, _ in [r for r in rows if r[1] >= dt.datetime(2025, 6, 5)]:
        hist = [q for kk, tt, q in rows if kk == k and when - dt.timedelta(days=30) <= tt < when]
        assert got[(k, when)] == (float(sum(hist)), len(hist))


def test_ts_literal_accepts_dates_and_strings(spark):
    row = spark.range(1).select(ts("2025-07-01").alias("a"), ts(dt.date(2025, 7, 1)).alias("b")).first()
    assert row.a == row.b == dt.datetime(2025, 7, 1)


def test_exact_percentiles_equal_spark_percentile(spark):
    from shelfwise.operators.quantiles import exact_percentiles

    rng = random.Random(11)
    rows = []
    for g in ("a", "b", "c"):
        size = {"a": 1, "b": 60, "c": 700}[g]
        for i in range(size):
            v = rng.choice([0.0, -3.5, 2.0, round(rng.uniform(-1e4, 1e6), 2), round(rng.uniform(0, 1), 4)])
            rows.append((g, v, None if i % 7 == 0 else float(i % 5)))
    rows.append(("d", None, None))
    df = spark.createDataFrame(rows, "g string, v double, w double")
    probs = (0.0, 0.1, 0.25, 0.3, 0.5, 0.7, 0.75, 0.9, 1.0)
    got = {r.g: (r.v_q, r.w_q) for r in exact_percentiles(df, ["v", "w"], by=["g"], probs=probs).collect()}
    want = {
        r.g: (r.v_q, r.w_q)
        for r in df.groupBy("g").agg(
            F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("v_q"),
            F.percentile("w", F.array(*[F.lit(p) for p in probs])).alias("w_q"),
        ).collect()
    }
    assert set(got) == set(want) == {"a", "b", "c", "d"}
    for g in want:
        for a, b in zip(got[g], want[g]):
            if b is None:
                assert a is None, g
            else:
                assert np.allclose(a, b, rtol=1e-12, atol=1e-9), (g, a, b)


def test_running_count_is_the_row_number(spark):
    rng = random.Random(5)
    rows = [(i, float(rng.choice([0, 1, 1, 2, 3.5, -4, rng.uniform(-100, 1e5)]))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double").withColumn("one", F.lit(1))
    got = {r.id: r.rn for r in running_total_desc(df, "v", "id", "rn", weight="one").collect()}
    want = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
