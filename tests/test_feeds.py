"""Price files and receipts that arrive in batches, on made-up lines."""

import datetime as dt
from decimal import Decimal as D

from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming import feeds, receipts

LINES = [
    "product_id|name|price|changed_ts",
    "7|Prego|1.50|2025-01-02 10:00:00",
    "7|Prego novo|1.60|2025-01-03 10:00:00",
    "7|Prego velho|1.40|2025-01-01 10:00:00",
    "8||2.00|2025-01-01 10:00:00",
    # Deliberately malformed lines:
    "8|Porca|2,00|2025-01-01 10:00:00",
    "9|Porca|2.00|2025-02-30 10:00:00",
    "9|Porca|2.00",
    "9|Porca|2.00|2025-01-01 10:00:00|x",
    "",
    "٣|Porca|2.00|2025-01-01 10:00:00",
    "9|Porca|2.00\n|2025-01-01 10:00:00",
]


def _land(spark, folder, ids):
    spark.createDataFrame([(i, f"file-{i % 2}.csv", LINES[i]) for i in ids], SCHEMAS["feed_lines"]).coalesce(1).write.mode("append").parquet(folder)


def test_price_files_pass_through_the_layers_once(spark, tmp_path):
    landing, lake, checkpoint = (str(tmp_path / n) for n in ("landing", "lake", "checkpoint"))
    _land(spark, landing, [0, 1, 2, 2, 5, 6])
    feeds.ingest_price_files(spark, landing, lake, checkpoint)
    _land(spark, landing, [3, 4, 5, 7, 8, 9, 10, 11])
    result = feeds.ingest_price_files(spark, landing, lake, checkpoint)
    got = sorted((r.layer, r.feed_line_id, r.file_name, r.text) for r in result.collect())
    assert got == [("gold", 2, "file-0.csv", LINES[2])] + [("rejected", i, f"file-{i % 2}.csv", LINES[i]) for i in range(5, 12)]
    gold = result.where("layer = 'gold'").first()
    assert (gold.product_id, gold.name, gold.price, gold.changed_ts) == (7, "Prego novo", D("1.60"), dt.datetime(2025, 1, 3, 10))
    assert result.where("layer = 'rejected' and coalesce(cast(product_id as string), name, cast(price as string), cast(changed_ts as string)) is not null").count() == 0

    layers = {name: sorted(map(str, spark.read.parquet(f"{lake}/{name}").collect())) for name in ("bronze", "silver")}
    assert {name: len(rows) for name, rows in layers.items()} == {"bronze": 13, "silver": 4}
    # The first batch again, as after a stop before it was committed.
    again = spark.createDataFrame([(i, f"file-{i % 2}.csv", LINES[i]) for i in (0, 1, 2, 2, 5, 6)], SCHEMAS["feed_lines"])
    feeds.carry_batch(again, 0, lake)
    assert layers == {name: sorted(map(str, spark.read.parquet(f"{lake}/{name}").collect())) for name in ("bronze", "silver")}
    after = feeds.ingest_price_files(spark, landing, lake, checkpoint)
    assert sorted((r.layer, r.feed_line_id, r.file_name, r.text) for r in after.collect()) == got


def test_receipts_may_come_before_their_purchase_and_repeat(spark, tmp_path):
    bought, moves, table, checkpoint = (str(tmp_path / n) for n in ("bought", "moves", "table", "checkpoint"))
    day = lambda d: dt.datetime(2025, 1, d)

    def land(purchases, receipts_):
        spark.createDataFrame([(p, 1, day(1), product, D(1), D(q)) for p, product, q in purchases], SCHEMAS["purchase_lines"]).write.mode("append").parquet(bought)
        rows = [(m, product, 1, day(m), m, "E", origin, p, D(q), D(0)) for m, p, product, q, origin in receipts_]
        spark.createDataFrame(rows, SCHEMAS["stock_moves"]).write.mode("append").parquet(moves)
        result = receipts.keep_receipts(spark, bought, moves, table, checkpoint)
        return {(r.purchase_id, r.product_id): (r.ordered, r.received, r.purchase_ts, r.last_receipt_ts, r.status) for r in result.collect()}

    first = land([(1, 5, 4), (1, 5, 4), (2, 5, 3)], [(3, 3, 5, 9, "C"), (4, 1, 5, 2, "C"), (4, 1, 5, 2, "C"), (5, 2, 5, 3, "A")])
    assert first == {(1, 5): (8, 2, day(1), day(4), "partial"), (2, 5): (3, 0, day(1), None, "open"), (3, 5): (0, 9, None, day(3), "excess")}
    second = land([(3, 5, 9)], [(4, 1, 5, 2, "C"), (6, 1, 5, 6, "C"), (7, None, 5, 6, "C")])
    assert second == {(1, 5): (8, 8, day(1), day(6), "complete"), (2, 5): (3, 0, day(1), None, "open"), (3, 5): (9, 9, day(1), day(3), "complete")}
