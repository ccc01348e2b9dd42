"""Removing long strings that repeat earlier text, wherever they begin.

A byte goes if it lies in a string of `span` bytes that also starts earlier
in the corpus. Deciding this for every start would need the suffix order of
the whole corpus, so most starts are settled by hashes first: each string of
`span` bytes has one anchor, the least-hashed gram in it, and equal strings
have equal anchors. Starts with the same anchor form a window on the text.

* An anchor gram that occurs once has nothing to remove.
* A window that is equal to an earlier one is removed whole.
* The other windows on a repeated gram go to one partition. In the suffix
  order of their starts, ties by position, the nearest smaller position with
  `span` common bytes is the entry just before: the longest previous factor
  of such a start reaches the span, and the string is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import hashing
from shelfwise.llm.keys import keyed
from shelfwise.session import materialize

SPAN = 100
GRAM = 32
STARTS_AT_A_TIME = 200_000


def anchored_windows(texts: hashing.Texts, span: int, gram: int) -> dict[str, np.ndarray]:
    """The runs of starts that share an anchor: row, start, starts, gram, context."""
    data, offsets = texts.data, texts.offsets
    if len(data) < span:
        return {name: np.zeros(0, np.int64) for name in ("row", "start", "starts")} | {name: np.zeros(0, np.uint64) for name in ("gram", "context")}
    strings = hashing.Substrings(data)
    at = np.arange(len(data) - gram + 1)
    grams = strings.hashes(at, at + gram)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least, width, wanted = (grams & ~low) | at.astype(np.uint64), 1, span - gram + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    anchor = (least & low).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    for end in offsets[1:]:
        inside[max(end - span + 1, 0) : end] = False
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    start, end = start[inside[start]], end[inside[start]]
    row = np.searchsorted(offsets, start, "right") - 1
    context = hashing.mix(strings.hashes(start, end - 1 + span) + (anchor[start] - start).astype(np.uint64))
    return {"row": row, "start": start - offsets[row], "starts": end - start, "gram": grams[anchor[start]], "context": context}


def _windows(span: int, gram: int) -> Callable:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, versions = batch.column("key").to_numpy(), batch.column("version").to_numpy()
            for block in hashing.blocks(batch.column("text")):
                found = anchored_windows(block, span, gram)
                key, version = keys[block.first + found["row"]], versions[block.first + found["row"]]
                order = np.lexsort((found["start"], version, key, found["context"], found["gram"]))
                group, context, start = (found[c][order] for c in ("gram", "context", "start"))
                key, version, place = key[order], version[order], start * 128 + found["starts"][order]
                first = np.ones(len(group), bool)
                first[1:] = (group[1:] != group[:-1]) | (context[1:] != context[:-1])
                leader = np.maximum.accumulate(np.where(first, np.arange(len(group)), 0)) if len(group) else np.zeros(0, int)
                # An equal window earlier in this block settles a window; a key of its own keeps it out of large groups.
                known = (key != key[leader]) | (version != version[leader]) | (start != start[leader])
                alone = hashing.mix(key.astype(np.uint64) * np.uint64(31) + place.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(known, alone, group).view(np.int64)),
                        pa.array(context.view(np.int64)),
                        pa.array(key),
                        pa.array(version),
                        pa.array(place),
                        pa.array(known),
                    ],
                    ["gram", "context", "key", "version", "place", "known"],
                )

    return windows


def _open_windows(span: int, text: str) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column("row").field(text)
            for key, version, whole, open_windows in zip(batch.column("key"), batch.column("version"), texts, batch.column("open")):
                data = whole.as_py().encode()
                for window in open_windows.as_py():
                    start, starts = divmod(window["place"], 128)
                    rows.append((window["gram"], key.as_py(), version.as_py(), start, data[start : start + starts - 1 + span]))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["gram", "key", "version", "start", "bytes"])

    return cut


def repeated_starts(windows: pa.Table, span: int) -> pa.Table:
    """Of all starts in some windows those whose string also starts earlier, as (key, version, start)."""
    windows = windows.sort_by([("key", "ascending"), ("version", "ascending"), ("start", "ascending")])
    texts = windows["bytes"].to_pylist()
    starts = np.array([len(t) - span + 1 for t in texts])
    strings = np.concatenate([np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), span) for t in texts])
    strings = np.ascontiguousarray(strings).view(f"S{span}").ravel()
    row = np.repeat(np.arange(len(texts)), starts)
    start = windows["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
    order = np.argsort(strings, kind="stable")
    # The previous smaller position in suffix order, if all `span` bytes agree.
    longest = np.zeros(len(order), bool)
    longest[1:] = strings[order[1:]] == strings[order[:-1]]
    repeated = np.sort(order[longest])
    return pa.table({"key": windows["key"].to_numpy()[row[repeated]], "version": windows["version"].to_numpy()[row[repeated]], "start": start[repeated]})


def _suffix_order(span: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size * (span - GRAM) // 2 >= STARTS_AT_A_TIME:
                table = pa.Table.from_batches(waiting)
                gram = table["gram"].to_numpy()
                whole = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on
                if whole:
                    yield from repeated_starts(table[:whole], span).to_batches()
                waiting = table[whole:].to_batches()
                size = len(table) - whole
        if size:
            yield from repeated_starts(pa.Table.from_batches(waiting), span).to_batches()

    return compare


def _kept(span: int) -> Callable:
    def keep(texts: pa.Array, windows: pa.Array, starts: pa.Array) -> pa.Array:
        kept, spans = [], []
        for text, places, single in zip(texts, windows, starts):
            data = text.as_py().encode()
            runs = [(p // 128, p // 128 + p % 128 - 1 + span) for p in places.as_py() or ()] + [(s, s + span) for s in single.as_py() or ()]
            merged: list[list[int]] = []
            for a, b in sorted(runs):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            edges = [0, *(x for run in merged for x in run), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "length": b - a} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, kind)], ["kept", "spans"])

    return keep


def remove_repeats(docs: DataFrame, span: int = SPAN, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add `kept`, the UTF-8 bytes that stay, and `spans`, the removed runs.

    Documents are taken in order of `key` (long), nulls first. Strings never
    cross documents and are judged on the input, not on what is left; a null
    text is empty. Rows that repeat a key follow each other by a hash of the
    text, and equal rows count as one document with one result. Columns
    named kept and spans are replaced, all others stay.
    """
    rows = keyed(docs, text, key, without=("kept", "spans"))
    whole = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    texts = rows.select("key", "version", whole.alias("text"))
    windows = texts.mapInArrow(_windows(span, GRAM), "gram long, context long, key long, version int, place long, known boolean")
    same_gram = Window.partitionBy("gram")
    windows = windows.select(
        "*", F.count("*").over(same_gram).alias("n"), (F.min("context").over(same_gram) != F.max("context").over(same_gram)).alias("mixed")
    ).where("known or n > 1")
    place = F.struct("key", "version", "place")
    windows = windows.withColumn("copy", F.col("known") | (place > F.min(place).over(Window.partitionBy("gram", "context"))))
    found = materialize(
        windows.where("copy or mixed")
        .groupBy("key", "version")
        .agg(
            F.collect_set(F.when(F.col("copy"), F.col("place"))).alias("copies"),
            F.collect_set(F.when(~F.col("copy"), F.struct("gram", "place"))).alias("open"),
        )
    )
    open_windows = found.where("size(open) > 0").select("key", "version", "open")
    # Whole rows, as in the last join, so that both use one shuffle of the texts.
    with_text = rows.join(open_windows, ["key", "version"])
    cut = with_text.mapInArrow(_open_windows(span, text), "gram long, key long, version int, start long, bytes binary").distinct()
    repeated = cut.repartition("gram").sortWithinPartitions("gram").mapInArrow(_suffix_order(span), "key long, version int, start long")
    repeated = repeated.groupBy("key", "version").agg(F.collect_list("start").alias("starts"))

    result = F.arrow_udf(_kept(span), "kept binary, spans array<struct<start: long, length: long>>")
    joined = rows.join(found.select("key", "version", "copies"), ["key", "version"], "left").join(repeated, ["key", "version"], "left")
    return joined.withColumn("_result", result(whole, "copies", "starts")).select("row.*", "_result.*")


def keep_characters(removed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of `remove_repeats` with `text` cut to what stayed.

    A character that was cut in part goes, as do replacement characters
    (U+FFFD) in a text that was cut.
    """
    whole = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return removed.withColumn(text, F.when(F.size("spans") > 0, whole).otherwise(F.col(text))).drop("kept", "spans")
