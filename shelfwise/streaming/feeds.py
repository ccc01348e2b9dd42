"""Price files carried through the lake layers as they land.

Each batch is written to folders of its own in bronze (every line) and
silver (complete lines with a business key), then merged into gold (the
latest line of each product) and into the lines set aside. A batch that is
repeated after a stop finds its bronze folder and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import parse_ddl
from shelfwise.sources.keyed import merge, read_keyed
from shelfwise.sources.lake import committed_versions, version_path
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.ingest import landed_files

HEADER = "product_id|name|price|changed_ts"
PRICE_DDL = "feed_line_id bigint, file_name string, text string, product_id bigint, name string, price decimal(18,2), changed_ts timestamp_ntz"


def parse_prices(lines: DataFrame) -> DataFrame:
    """Lines with their typed fields and a state: complete, partial (an empty field) or rejected. Headers are left out."""
    fields = F.split("text", r"\|", -1)
    patterns = {"product_id": r"\A[0-9]{1,18}\z", "name": r"(?s)\A.*\z", "price": r"\A[0-9]{1,16}\.[0-9]{2}\z", "changed_ts": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"}
    text = {name: F.try_element_at("_fields", F.lit(k + 1)) for k, name in enumerate(patterns)}
    fits = F.size("_fields") == len(patterns)
    for name, pattern in patterns.items():
        fits = fits & ((text[name] == "") | text[name].rlike(pattern))
    fits = fits & ((text["changed_ts"] == "") | text["changed_ts"].try_cast("timestamp_ntz").isNotNull())
    complete = F.forall("_fields", lambda field: field != "")
    parsed = lines.where(F.col("text") != HEADER).withColumn("_fields", fields)
    parsed = parsed.withColumn("state", F.when(F.coalesce(fits, F.lit(False)), F.when(complete, "complete").otherwise("partial")).otherwise("rejected"))
    kept = lambda name, kind: F.when(F.col("state") != "rejected", F.nullif(text[name], F.lit("")).try_cast(kind)).alias(name)
    typed = [kept("product_id", "bigint"), kept("name", "string"), kept("price", "decimal(18,2)"), kept("changed_ts", "timestamp_ntz")]
    return parsed.select("feed_line_id", "file_name", "text", *typed, "state")


def carry_batch(batch: DataFrame, number: int, lake: str) -> None:
    """Take one batch of lines through all layers; the same number again changes no layer."""
    spark = batch.sparkSession

    def layer(name: str, rows: DataFrame) -> DataFrame:
        path = f"{lake}/{name}"
        if number not in committed_versions(spark, path):
            rows.write.mode("overwrite").parquet(version_path(path, number))
        return spark.read.parquet(version_path(path, number))

    # Later layers start from what bronze holds, so a repeated batch has the same rows and times.
    bronze = layer("bronze", parse_prices(batch).withColumns({"batch": F.lit(number), "extracted_at": F.current_timestamp()}))
    silver = layer("silver", bronze.where("state = 'complete'").withColumn("bk_columns", F.col("product_id").cast("string")))
    columns = [name for name, _ in parse_ddl(PRICE_DDL)]
    merge(silver.select(*columns), f"{lake}/gold", ["product_id"], ["changed_ts", "feed_line_id"])
    merge(bronze.where("state = 'rejected'").select(*columns), f"{lake}/rejected", ["feed_line_id"], ["feed_line_id"])


def ingest_price_files(spark: SparkSession, landing: str, lake: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Carry all files landed since the last call; returns gold and the rejected lines, by `layer`."""
    stream = landed_files(spark, landing, SCHEMAS["feed_lines"], files_per_batch=files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda batch, number: carry_batch(batch, number, lake))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    of = lambda name: read_keyed(spark, f"{lake}/{name}", PRICE_DDL).select(F.lit(name).alias("layer"), "*")
    return of("gold").unionByName(of("rejected"))
