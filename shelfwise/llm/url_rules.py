"""Block and allow rules for URLs, found by a sort-merge range join.

A host is keyed by its labels in reverse, so that all subdomains of a host
follow it and each rule covers one interval of keys. URLs and rules are
sorted together over many tasks, split within a host if need be. Each task
sweeps its part once and keeps a stack of the rules whose intervals it is in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

ADDED = ("host", "path", "rule", "verdict")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULES_DDL = "array<struct<path: string, verdict: string, rule: string>>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels in reverse, each closed by a dot: only a host and its subdomains begin with its key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def enclosing(key: str) -> list[str]:
    """The keys of a host and of all hosts above it, highest first."""
    return [key[: i + 1] for i, c in enumerate(key) if c == "."]


def best_rule(stack: list[tuple[str, list[dict]]], path: str) -> dict | None:
    """The longest rule on the stack whose path begins `path`; of equal ones a block."""
    fitting = [rule for _, rules in stack for rule in rules if path.startswith(rule["path"])]
    return max(fitting, key=lambda r: (len(r["rule"]), len(r["path"]), r["verdict"]), default=None)


def _sweep(open_at: dict[int, list[str]], rules_of: dict[str, list[dict]]) -> Callable:
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            keys, paths, rules = (batch.column(name).to_pylist() for name in ("key", "path", "rules"))
            if stack is None and keys:
                part = batch.column("part")[0].as_py()
                stack = [(key, rules_of[key]) for key in open_at[part] if key in rules_of]
            found = []
            for key, path, own in zip(keys, paths, rules):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if own is not None and not (stack and stack[-1][0] == key):
                    stack.append((key, own))
                found.append(best_rule(stack, path) if own is None and stack else None)
            columns = [pa.array([f and f[name] for f in found], pa.string()) for name in ("rule", "verdict")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("host"), batch.column("path"), *columns], ["row", *ADDED]).filter(batch.column("rules").is_null())

    return sweep


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """The rows of `pages` with host, path, the rule that decides and its verdict.

    `rules` has host, path and verdict (`allow` or `block`). A rule fits its
    host and all subdomains if the URL's path begins with the rule's. The
    longest rule wins, of equally long ones that with the longer path, then a
    block. Without a rule, `rule` is null and the verdict is `otherwise`. A
    URL that is null or has no `://` has an empty host, which no rule fits;
    rules with a null or empty host fit nothing. Columns of `pages` named like
    added ones are replaced. All columns are sorted with the URL, so select
    those that are needed. A task keeps all rules of the hosts that enclose
    the one it is at.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c not in ADDED]
    urls = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    urls = urls.select("row", "host", "path", host_key(F.col("host")).alias("key"), F.lit(None).cast(RULES_DDL).alias("rules"))

    rule_path = F.coalesce("path", F.lit(""))
    rule_host = F.translate("host", CAPITALS, CAPITALS.lower())
    rule = F.struct(rule_path.alias("path"), "verdict", F.concat(rule_host, rule_path).alias("rule"))
    by_host = rules.where("host != ''").groupBy(host_key(rule_host).alias("key")).agg(F.collect_set(rule).alias("rules"))
    starts = by_host.select(F.lit(None).cast(urls.schema["row"].dataType).alias("row"), F.lit("").alias("host"), F.lit("").alias("path"), "key", "rules")

    # Rules first among equal keys; the hash splits a host with many pages over tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "is_url", "spread"]
    events = urls.unionByName(starts).withColumns({"is_url": F.col("rules").isNull(), "spread": F.when(F.col("rules").isNull(), F.xxhash64("row"))})
    events = events.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    events = materialize(events.drop("is_url", "spread"))
    # One host for each task, and the rules whose intervals it begins in.
    open_at = {part: enclosing(key) for part, key in events.groupBy("part").agg(F.min("key")).collect()}
    hosts = spark.createDataFrame([(key,) for key in {key for keys in open_at.values() for key in keys}], "key string")
    rules_of = {row.key: [r.asDict() for r in row.rules] for row in by_host.join(F.broadcast(hosts), "key", "left_semi").collect()}

    schema = urls.select("row", "host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict")).schema
    for field in schema:
        field.nullable = True
    swept = events.mapInArrow(_sweep(open_at, rules_of), schema)
    return swept.select("row.*", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
