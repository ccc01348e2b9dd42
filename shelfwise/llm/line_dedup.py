"""Deleting runs of lines that repeat earlier ones.

A fingerprint is the hash of a run of lines that is just long enough to
matter: one long line, or as many short ones as it takes, from each line
onwards and up to each line. Every repeated run is covered by such runs, and
each is looked up whole, so it does not matter what other lines stand around
its first place in the corpus. Later places are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.keys import keyed

LEAST_CHARS = 60  # characters of a run worth deleting
RUNS_DDL = "array<struct<hash: long, start: int, end: int>>"


def shortest_runs(sizes: list[int], least: int = LEAST_CHARS) -> list[tuple[int, int]]:
    """The shortest runs (start, end) of `least` characters that begin or end at each line."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    begins, ends = np.arange(len(sizes)), np.arange(1, len(before))
    onwards = np.searchsorted(before, before[:-1] + least)
    back = np.searchsorted(before, before[1:] - least, "right") - 1
    whole = onwards < len(before)
    return sorted({*zip(begins[whole].tolist(), onwards[whole].tolist()), *zip(back[back >= 0].tolist(), ends[back >= 0].tolist())})


def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        hashes, starts, ends, number = [], [], [], [0]
        for text in texts:
            lines = [line.strip() for line in (text.as_py() or "").split("\n")]
            for start, end in shortest_runs([len(line) for line in lines]):
                hashes.append(xxhash.xxh64_intdigest("\n".join(lines[start:end])) - (1 << 63))
                starts.append(start)
                ends.append(end)
            number.append(len(hashes))
        runs = pa.StructArray.from_arrays([pa.array(hashes, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["hash", "start", "end"])
        yield pa.ListArray.from_arrays(pa.array(number, pa.int32()), runs)


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    kept = []
    for text, gone in zip(texts.to_pylist(), runs.to_pylist()):
        if gone:
            lines = text.split("\n")
            keep = np.ones(len(lines), bool)
            for run in gone:
                keep[run["start"] : run["end"]] = False
            text = "\n".join(line for line, stays in zip(lines, keep) if stays)
        kept.append(text)
    return pa.array(kept, pa.string())


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` with repeated runs of lines deleted from `text`, and `n_removed_lines`.

    A run goes if it has at least LEAST_CHARS characters and follows the same
    lines earlier in the corpus, in order of `key`, nulls first, then line.
    Lines are compared without white space at their ends. Documents stay even
    if nothing is left; a null text stays null. Rows equal in key and text
    count as one document with one result.
    """
    rows = keyed(docs, text, key, without=("n_removed_lines",))
    whole = F.col(f"row.{text}")
    places = rows.select("key", "version", F.explode(F.arrow_udf(_runs, RUNS_DDL)(whole)).alias("run")).select("key", "version", "run.*")
    place = F.struct("key", "version", "start")
    first = places.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("hash", "first")
    later = places.join(first, "hash").where(place > F.col("first"))
    runs = later.groupBy("key", "version").agg(F.collect_set(F.struct("start", "end")).alias("runs"))

    kept = F.arrow_udf(_without, "string")(whole, F.col("runs"))
    removed = F.size(F.split(whole, "\n")) - F.size(F.split("_kept", "\n"))
    emptied = (F.col("_kept") == "") & (whole != "")
    changed = rows.join(runs, ["key", "version"], "left").withColumn("_kept", kept)
    changed = changed.withColumn("n_removed_lines", F.coalesce(removed + F.when(emptied, 1).otherwise(0), F.lit(0)))
    columns = [F.col("_kept").alias(c) if c == text else F.col(f"row.{c}").alias(c) for c in docs.columns if c != "n_removed_lines"]
    return changed.select(*columns, "n_removed_lines")
