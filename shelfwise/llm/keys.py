"""Identity and order of documents whose ids may be null or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_ID = -(1 << 63)


def keyed(docs: DataFrame, text: str, key: str, without: tuple[str, ...] = ()) -> DataFrame:
    """(row, key, version): the columns of a document but for `without`, its id and a hash of its text.

    (key, version) orders documents by id, nulls first, then by the hash;
    only rows equal in id and text share it.
    """
    own = [c for c in docs.columns if c not in without]
    return docs.select(F.struct(*own).alias("row")).select(
        "row",
        F.coalesce(F.col(f"row.{key}").cast("long"), F.lit(NO_ID)).alias("key"),
        F.hash(F.coalesce(F.col(f"row.{text}"), F.lit(""))).alias("version"),
    )
