"""Tables kept by key and the streams that feed them, on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfwise.sources import keyed
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming import ingest

SCHEMA = "k long, v string, at long"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(k, "old", 1) for k in range(40)], SCHEMA)
    keyed.merge(first, path, ["k"], ["at"], buckets=8)
    before = keyed.bucket_folders(spark, path)
    update = spark.createDataFrame([(3, "new", 2), (3, "newer", 3), (4, "stale", 0)], SCHEMA)
    for _ in range(2):
        keyed.merge(update, path, ["k"], ["at"])
    after = keyed.bucket_folders(spark, path)
    moved = [name for name in before if before[name] != after[name]]
    assert len(before) == len(after) > 2 >= len(moved) >= 1
    assert _rows(keyed.read_keyed(spark, path, SCHEMA)) == sorted((k, "newer" if k == 3 else "old", 3 if k == 3 else 1) for k in range(40))


def test_an_empty_table_and_an_empty_update(spark, tmp_path):
    path = str(tmp_path / "table")
    assert keyed.read_keyed(spark, path, SCHEMA).count() == 0
    keyed.merge(spark.createDataFrame([], SCHEMA), path, ["k"], ["at"])
    assert keyed.read_keyed(spark, path, SCHEMA).count() == 0
    keyed.merge(spark.createDataFrame([(None, "no key", 1)], SCHEMA), path, ["k"], ["at"])
    assert _rows(keyed.read_keyed(spark, path, SCHEMA)) == [(None, "no key", 1)]


def test_a_failed_batch_is_retried(spark, tmp_path, monkeypatch):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA).write.parquet(landing)

    def broken(*args, **kwargs):
        raise OSError("made-up write failure")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "merge", broken)
        with pytest.raises(Exception, match="made-up write failure"):
            ingest.ingest_files(spark, landing, SCHEMA, table, checkpoint, ["k"], ["at"])
    assert keyed.read_keyed(spark, table, SCHEMA).count() == 0
    spark.createDataFrame([(2, "c", 2)], SCHEMA).write.mode("append").parquet(landing)
    got = ingest.ingest_files(spark, landing, SCHEMA, table, checkpoint, ["k"], ["at"])
    assert _rows(got) == [(1, "a", 1), (2, "c", 2)]


def test_many_small_batches_are_merged_at_once(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    for arrival in (1, 2):
        rows = [(k, f"v{at}", at) for at in (arrival, arrival + 1) for k in range(6)]
        spark.createDataFrame(rows, SCHEMA).repartition(4).write.mode("append").parquet(landing)
        got = ingest.ingest_files(spark, landing, SCHEMA, table, checkpoint, ["k"], ["at"], files_per_batch=1)
        assert _rows(got) == [(k, f"v{arrival + 1}", arrival + 1) for k in range(6)]
        assert len(keyed.committed_versions(spark, table)) == arrival


def test_balances_count_each_move_once(spark, tmp_path):
    def move(i, day, kind, quantity, balance):
        return (i, 7, 1, dt.datetime(2025, 1, day), i, kind, "C", None, D(quantity), D(balance))

    batches = [[move(2, 2, "S", 4, 6), move(2, 2, "S", 4, 6)], [move(1, 1, "E", 10, 10), move(2, 2, "S", 4, 6)], [move(3, 3, "E", 1, 7)]]
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    schema = SCHEMAS["stock_moves"]
    balances = []
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        balances.append(ingest.keep_balances(spark, landing, schema, table, checkpoint).collect())
    assert [r[0].balance for r in balances] == [D(6), D(6), D(7)]
    assert _rows(ingest.running_balances(spark.read.schema(schema).parquet(landing))) == sorted(tuple(r) for r in balances[-1])
    assert [(r.entered, r.exited, r.moves, r.last_move_ts) for r in balances[-1]] == [(D(11), D(4), 3, dt.datetime(2025, 1, 3))]
