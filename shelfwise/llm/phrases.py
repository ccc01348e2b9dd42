"""Phrases of two and three words that occur together more often than their parts suggest.

Every word begins a suffix of its piece of text, of at most three words. The
words' counts cut the suffixes into groups that fit in memory: a group holds
all suffixes that begin with some words, and where one word begins too many,
those that begin with some pairs or triples. Each group is sorted into a
subtree of its own, whose leaf totals count the phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import hashing
from shelfwise.session import materialize

LEAST = 10  # occurrences of a phrase
COVERED = 50  # percent of a phrase's occurrences inside a longer one that make it redundant
SUFFIXES = 2_000_000  # suffixes that a group should hold
SLOTS = 24  # bits: frequent words are marked in 2**SLOTS slots, by hash
SUFFIXES_MERGED = 400_000  # suffixes that a task merges before it passes them on

_CUT = np.zeros(256, bool)
_CUT[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _CUT.copy()
_GAP[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

COLUMNS = ("first", "second", "third", "times")


class Words(NamedTuple):
    """The words of some texts in order; words of one piece share `piece`. Ids differ by language."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    ids: np.ndarray


def words_of(texts: hashing.Texts, language: np.ndarray) -> Words:
    data = _LOWER[texts.data]
    gap = _GAP[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = gap[:-1]
    edge[texts.offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~gap)
    edge[:-1] = gap
    edge[-1] = True
    edge[texts.offsets] = True
    stops = np.flatnonzero(edge)
    ends = stops[np.searchsorted(stops, starts, "right")]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    ids = hashing.mix(hashing.Substrings(data).hashes(starts, ends) + language[texts.first + text])
    return Words(data, starts, ends, text, np.cumsum(_CUT[data])[starts] + text, np.maximum(ids, np.uint64(1)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """Words of each block of texts, with the language of each text."""
    for batch in batches:
        names = batch.column(1).to_pylist()
        known = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(names)}
        language = np.array([known[name] for name in names], np.uint64)
        for block in hashing.blocks(batch.column(0)):
            yield words_of(block, language), names[block.first :]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, names in _blocks(batches):
        ids, at, times = np.unique(words.ids, return_index=True, return_counts=True)
        starts, length = words.starts[at], (words.ends - words.starts)[at]
        offsets = np.concatenate([[0], np.cumsum(length)])
        letters = words.data[np.repeat(starts - offsets[:-1], length) + np.arange(offsets[-1])]
        text = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters)).cast(pa.string())
        language = pa.array(names, pa.string()).take(pa.array(words.text[at]))
        columns = [pa.array(ids.view(np.int64)), language, text, pa.array(times)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "word", "times"])


def summed(suffixes: np.ndarray) -> np.ndarray:
    """Columns (first, second, third, times) with equal suffixes added up, in sorted order."""
    order = np.lexsort(suffixes[2::-1])
    suffixes = suffixes[:, order]
    new = np.ones(suffixes.shape[1], bool)
    new[1:] = (suffixes[:3, 1:] != suffixes[:3, :-1]).any(axis=0)
    at = np.flatnonzero(new)
    return np.vstack([suffixes[:3, at], np.add.reduceat(suffixes[3], at)]) if len(at) else suffixes


def suffixes_of(words: Words, frequent: np.ndarray, heavy: np.ndarray) -> np.ndarray:
    """Suffixes of two and three words, each cut before its first rare word.

    A suffix that begins with a heavy word also counts as its first two words.
    """
    ids = np.concatenate([words.ids, np.zeros(2, np.uint64)])
    piece = np.concatenate([words.piece, [-1, -2]])
    known = np.concatenate([frequent[words.ids >> np.uint64(64 - SLOTS)], [False, False]])
    first = np.flatnonzero(known[:-2] & known[1:-1] & (piece[:-2] == piece[1:-1]))
    third = np.where(known[first + 2] & (piece[first + 2] == piece[first]), ids[first + 2], np.uint64(0))
    found = np.vstack([ids[first], ids[first + 1], third, np.ones(len(first), np.uint64)])
    pairs = found[:, np.isin(found[0], heavy) & (third > 0)]
    pairs[2] = 0
    return summed(np.hstack([found, pairs]))


def _suffixes(marked: np.ndarray, heavy: np.ndarray, parts: int) -> Callable:
    def passed_on(found: list[np.ndarray]) -> pa.RecordBatch:
        first, second, third, times = summed(np.hstack(found))
        deeper = hashing.mix(second + hashing.mix(third))
        part = hashing.mix(first + np.where(np.isin(first, heavy), deeper, np.uint64(0))) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        part = part[order]
        start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else order
        ends = pa.py_buffer((8 * np.append(start, len(part))).astype(np.int32))
        # One row for each group: its suffixes in binary columns take a third of the space of rows.
        packed = [pa.Array.from_buffers(pa.binary(), len(start), [None, ends, pa.py_buffer(column[order])]) for column in (first, second, third, times)]
        return pa.RecordBatch.from_arrays([pa.array(part[start].view(np.int64)), *packed], ["part", *COLUMNS])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(marked, bitorder="little").astype(bool)
        found, size = [], 0
        for words, _ in _blocks(batches):
            found.append(suffixes_of(words, frequent, heavy))
            size += found[-1].shape[1]
            if size >= SUFFIXES_MERGED:
                yield passed_on(found)
                found, size = [], 0
        if found:
            yield passed_on(found)

    return suffixes


def _subtree(heavy: np.ndarray, least: int) -> Callable:
    """Phrases of one group: its leaves are suffixes, and a pair's total is the sum of its leaves."""

    def subtree(group: pa.Table) -> pa.Table:
        leaves = summed(np.vstack([np.frombuffer(b"".join(group[name].to_pylist()), np.uint64) for name in COLUMNS]))
        # The pairs of heavy words have leaves of their own.
        inner = leaves.copy()
        inner[3, np.isin(leaves[0], heavy) & (leaves[2] > 0)] = 0
        inner[2] = 0
        phrases = np.hstack([summed(inner), leaves[:, leaves[2] > 0]])
        phrases = phrases[:, phrases[3] >= least].view(np.int64)
        return pa.table({name: phrases[i] for i, name in enumerate(COLUMNS)})

    return subtree


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit for each slot that a word falls in; 2**SLOTS bits, however many words there are."""
    slot = F.shiftrightunsigned("id", 64 - SLOTS) + 1
    bitmaps = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marked = np.zeros((1 << SLOTS) // 8, np.uint8)
    for bucket, bits in bitmaps.collect():
        marked[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return marked


def _score(a: str, left: str, right: str) -> F.Column:
    """floor(1,000,000 a² / (left × right)), in whole numbers of up to 38 digits."""
    wide = lambda name: f"cast({name} as decimal(19, 0))"
    return F.expr(f"1000000 * {wide(a)} * {wide(a)} div ({wide(left)} * {wide(right)})")


def collocations(docs: DataFrame, per_language: int = 2000, least: int = LEAST, text: str = "text", lang: str = "lang") -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut at `.,;:!?` and line ends into pieces,
    and these at spaces and tabs into words. A phrase is two or three words
    that stand together in pieces at least `least` times: a. Its score is
    floor(1,000,000 a² / (l r)), where l and r count the parts on both sides
    of its weakest cut (of equal ones the first). Pairs that occur in one
    longer phrase at least half of the time are left out. n counts the
    language's words. Ties rank by a, then by phrase. A null text is empty
    and a null language `und`; repeated rows count each time, and other
    columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    words = texts.mapInArrow(_word_counts, "id long, lang string, word string, times long").groupBy("id", "lang", "word").agg(F.sum("times").alias("times"))
    words = materialize(words)
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    parts = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SUFFIXES))
    # Fewer than `parts` words can have more than their share.
    heavy = np.array([row.id for row in words.where(F.col("times") * parts > total).collect()], np.int64).view(np.uint64)
    frequent = words.where(F.col("times") >= least)

    suffixes = texts.mapInArrow(_suffixes(_marked(frequent), heavy, parts), "part long, first binary, second binary, third binary, times binary")
    phrases = materialize(suffixes.groupBy("part").applyInArrow(_subtree(heavy, least), "first long, second long, third long, times long"))
    pairs = phrases.where("third = 0").select("first", "second", "times")
    triples = phrases.where("third != 0")

    inside = triples.select("first", "second", "times").unionAll(triples.select("second", "third", "times"))
    longer = inside.groupBy("first", "second").agg(F.max("times").alias("longer"))
    two = pairs.join(longer, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("times"), F.lit(True)))
    word = lambda place: frequent.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("times").alias(f"{place}_times"), *(["lang"] if place == "first" else []))
    two = two.join(word("first"), "first").join(word("second"), "second").select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("times").alias("a"),
        F.col("first_times").alias("l"), F.col("second_times").alias("r"), _score("times", "first_times", "second_times").alias("score"),
    )
    three = (
        triples.join(pairs.toDF("first", "second", "start_times"), ["first", "second"])
        .join(pairs.toDF("second", "third", "end_times"), ["second", "third"])
        .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
    )
    cut = lambda k, left, right: F.struct(_score("times", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    weakest = F.least(cut(1, "first_times", "end_times"), cut(2, "start_times", "third_times"))
    three = three.withColumn("cut", weakest).select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("times").alias("a"), "cut.l", "cut.r", "cut.score"
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    return ranked.join(F.broadcast(sizes.join(F.broadcast(ranked.select("lang").distinct()), "lang", "left_semi")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
