"""Supplier purchases matched with their stock receipts while both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import conform
from shelfwise.sources.keyed import read_keyed
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.ingest import landed_files, merge_stream

KEY = ["purchase_id", "product_id"]
MATCHED_DDL = (
    "purchase_id bigint, product_id bigint, ordered decimal(28,3), received decimal(28,3), "
    "purchase_ts timestamp_ntz, last_receipt_ts timestamp_ntz, status string"
)
STATE_DDL = f"{MATCHED_DDL}, events bigint"


def matched(purchases: DataFrame, moves: DataFrame) -> DataFrame:
    """Quantities ordered and received of each purchase and product, from tables or streams.

    Both sides become changes of one total, so neither waits for the other
    and nothing is too late. Repeated receipts count once however late they
    come, so their ids stay in the stream's state; keep it in RocksDB.
    """
    none, never = F.lit(0).cast("decimal(18,3)"), F.lit(None).cast("timestamp_ntz")
    ordered = purchases.select(*KEY, F.col("quantity").alias("ordered"), none.alias("received"), "purchase_ts", never.alias("receipt_ts"))
    receipts = moves.where((F.col("movement_type") == "E") & (F.col("origin") == "C") & F.col("purchase_id").isNotNull()).dropDuplicates(["movement_id"])
    received = receipts.select(*KEY, none.alias("ordered"), F.col("quantity").alias("received"), never.alias("purchase_ts"), F.col("movement_ts").alias("receipt_ts"))
    totals = ordered.unionByName(received).groupBy(*KEY).agg(
        F.sum("ordered").alias("ordered"), F.sum("received").alias("received"), F.min("purchase_ts").alias("purchase_ts"),
        F.max("receipt_ts").alias("last_receipt_ts"), F.count("*").alias("events"),
    )
    more = F.col("received") - F.col("ordered")
    status = F.when(F.col("received") == 0, "open").when(more < 0, "partial").when(more == 0, "complete").otherwise("excess")
    return conform(totals.withColumn("status", status), STATE_DDL)


def keep_receipts(spark: SparkSession, purchases: str, moves: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the published matches up to date with all purchases and ledger moves landed so far.

    A batch publishes the full new state of the purchases it changed, so a
    repeated batch writes the same rows again.
    """
    stream = lambda folder, name: landed_files(spark, folder, SCHEMAS[name], files_per_batch=files_per_batch)
    changes = matched(stream(purchases, "purchase_lines"), stream(moves, "stock_moves"))
    merge_stream(changes, table, checkpoint, KEY, ["events"], mode="update")
    return read_keyed(spark, table, STATE_DDL).drop("events")
