"""Work and memory stay bounded as tables grow."""

from pyspark.sql import functions as F

from shelfwise.operators import sales
from shelfwise.plans import forecast
from shelfwise.sources import audit


def test_sale_lines_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100, raising=False)
    lines = spark.range(3000).select(F.col("id").alias("line_id"), (F.col("id") % 1000).alias("sale_id"), F.lit(1).alias("quantity"))
    known = spark.range(900).select(F.col("id").alias("sale_id"), F.lit("a").alias("store"))
    found = sales.sale_lines(known, lines.unionAll(lines), ("quantity",))
    assert found.count() == 2700
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 150


def test_the_audit_result_does_not_run_the_checks_again(spark, sf0001, tmp_path):
    found = audit.extract_audit(spark, sf0001, str(tmp_path))
    assert found.count() == 10
    assert found.inputFiles() == []
