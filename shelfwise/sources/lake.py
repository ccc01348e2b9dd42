"""Publishing sinks and the file lake layers.

Published tables are folders of versions, `<table>/version=000001/`, ...;
the current version is the highest one whose write committed (`_SUCCESS`).
A replace writes a new version and never rewrites files in place, so a job
may read a table and publish its successor in the same plan, readers never
see a half-written table, and an empty result still replaces the old one.

Dated history tables are partitioned by their date column and written with
dynamic partition overwrite, which replaces only the dates present.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfwise.session import materialize

VERSION_PREFIX = "version="
MERGED = "_MERGED"

# CSV options that round-trip text exactly: RFC 4180 quote doubling, no
# whitespace trimming (the writer trims by default), embedded newlines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


# ---------------------------------------------------------------- versions

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers of a table whose writes committed, ascending."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:06d}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a published table, or None if it has none."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(version_path(path, versions[-1]))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path."""
    fs, hpath = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def next_version_path(spark: SparkSession, path: str) -> str:
    """The folder for a table's next version."""
    versions = committed_versions(spark, path)
    fs, _ = _fs_and_path(spark, path)
    nxt = (versions[-1] if versions else 0) + 1
    # Skip numbers left by attempts that never committed.
    while fs.exists(_fs_and_path(spark, version_path(path, nxt))[1]):
        nxt += 1
    return version_path(path, nxt)


def unmerged_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the committed versions that `mark_merged` has not marked, oldest first."""
    fs, hpath = _fs_and_path(spark, path)
    folders = [version_path(path, version) for version in committed_versions(spark, path)]
    return [folder for folder in folders if not fs.exists(hpath.suffix(f"/{folder.rsplit('/', 1)[1]}/{MERGED}"))]


def mark_merged(spark: SparkSession, folders: Iterable[str]) -> None:
    """Note in each folder that another table holds its rows."""
    for folder in folders:
        fs, mark = _fs_and_path(spark, f"{folder}/{MERGED}")
        fs.createNewFile(mark)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the next version of the table and return it read back."""
    spark = df.sparkSession
    target = next_version_path(spark, path)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a published table with `df`, whose columns may differ.

    Columns new in `df` are added; columns only in the old table are kept,
    as NULL (names compared case-insensitively). Returns the new version.
    """
    spark = df.sparkSession
    old = read_current(spark, path)
    if old is not None:
        have = {c.lower() for c in df.columns}
        kept = [f for f in old.schema.fields if f.name.lower() not in have]
        if kept:
            df = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in kept])
    return write_version(df, path)


def replace_snapshot(df: DataFrame, path: str, date_col: str, date=None) -> DataFrame:
    """Idempotent dated history: replace the dates present in `df`, keep others.

    With `date`, all rows are of that date, which is replaced even if there
    are none. Returns the rows now stored for those dates. `df` is computed once.
    """
    spark = df.sparkSession
    if date is not None:
        df.drop(date_col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{date_col}={date.isoformat()}")
        return spark.read.schema(df.schema).parquet(path).where(F.col(date_col) == F.lit(date)).select(*df.columns)
    df = materialize(df)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )
    dates = df.select(date_col).distinct()
    stored = spark.read.parquet(path)
    return stored.join(dates, date_col, "left_semi").select(*df.columns)


def publish(df: DataFrame, path: str, targets: Iterable[tuple[str, Sequence[str] | None, str | None]]) -> dict[str, DataFrame]:
    """Write one result to several schemas from one computation.

    `targets` are (schema, columns or None for all, tenant or None). The
    result is persisted once so the targets do not recompute it.
    """
    cached = df.persist()
    out = {}
    try:
        for schema, columns, tenant in targets:
            view = cached.select(*columns) if columns else cached
            if tenant is not None:
                view = view.withColumn("tenant", F.lit(tenant))
            out[schema] = replace_table(view, f"{path.rstrip('/')}/{schema}")
    finally:
        cached.unpersist()
    return out


# ---------------------------------------------------------------- upsert

def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Insert new keys, overwrite the non-key columns of existing ones.

    With `order`, the row greatest by `order` wins across both sides (and
    within either side); without it the update side wins. Rows are never
    merged column by column.
    """
    from shelfwise.operators.latest import latest_per_key

    cols = [c for c in target.columns if c not in keys]
    if order:
        return latest_per_key(target.unionByName(updates), keys, order, cols).select(*target.columns)
    untouched = target.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return untouched.unionByName(updates.select(*target.columns))


# ---------------------------------------------------------------- files

def flatten_lists(df: DataFrame, sep: str = "|") -> DataFrame:
    """Array columns become joined text (elements cast to string)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(F.array_join(F.transform(F.col(f.name), lambda e: e.cast("string")), sep).alias(f.name))
        elif isinstance(f.dataType, StructType):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# Stands for NULL in landed text, where an empty text is a value.
LANDED_NULL = "\u0001"


def export_csv(df: DataFrame, path: str, sep: str = ";", list_sep: str = "|") -> str:
    """Write a report as delimited UTF-8 text with a header; replaces `path`."""
    opts = dict(CSV_OPTIONS, sep=sep)
    flatten_lists(df, list_sep).write.mode("overwrite").options(**opts).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",") -> DataFrame:
    return spark.read.schema(schema).options(**dict(CSV_OPTIONS, sep=sep)).csv(path)


def land_transient(df: DataFrame, root: str, name: str, sep: str = ",") -> str:
    """Transient layer: the raw extract as delimited text with a header."""
    path = f"{root.rstrip('/')}/transient/{name}"
    df.write.mode("overwrite").options(**dict(CSV_OPTIONS, sep=sep, nullValue=LANDED_NULL)).csv(path)
    return path


def to_bronze(spark: SparkSession, csv_path: str, schema: str | StructType, root: str, name: str, extracted_at, sep: str = ",") -> DataFrame:
    """Bronze: the landed text typed by the source schema, stamped once."""
    from shelfwise.functions import ts

    path = f"{root.rstrip('/')}/bronze/{name}"
    landed = spark.read.schema(schema).options(**dict(CSV_OPTIONS, sep=sep, nullValue=LANDED_NULL)).csv(csv_path)
    bronze = landed.withColumn("extracted_at", ts(extracted_at))
    bronze.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def to_silver(bronze: DataFrame, key_cols: Sequence[str], root: str, name: str) -> DataFrame:
    """Silver: business key = key columns as text joined by '_'; rows with any NULL dropped.

    Repeated rows are kept: the layer cleans, it does not merge.
    """
    path = f"{root.rstrip('/')}/silver/{name}"
    by_name = {c.lower(): c for c in bronze.columns}
    keys = [F.col(by_name[k.lower()]).cast("string") for k in key_cols]
    silver = bronze.na.drop("any").withColumn("bk_columns", F.concat_ws("_", *keys))
    silver.write.mode("overwrite").parquet(path)
    return bronze.sparkSession.read.parquet(path)


def to_gold(silver: DataFrame, root: str, name: str, run_date) -> DataFrame:
    """Gold: a dated copy of silver; a rerun replaces only its run_date."""
    from shelfwise.functions.columns import as_datetime

    path = f"{root.rstrip('/')}/gold/{name}"
    date = as_datetime(run_date).date()
    return replace_snapshot(silver.withColumn("run_date", F.lit(date)), path, "run_date", date)
