"""Scoring texts with a probabilistic suffix tree.

A text is its words in lower case (A-Z only), each followed by a space, and
an end mark; the model gives each byte a probability from the longest
context of at most DEPTH bytes before it that the tree holds. A context
enters the tree if it was met often enough to be trusted and its
distribution of next bytes diverges from that of the next shorter context,
by which it is smoothed; so the tree grows with the training texts.

The score of a byte depends on the string that it ends, so Spark counts all
strings of DEPTH + 1 bytes and works out one score for each. Strings that end
in the same BRANCH bytes before the last are a branch of the tree and are
scored together; shorter contexts are few and known to all tasks.

Beside it stands a unigram model of words with add-one smoothing. Both tables
grow with the corpus: tasks hold the most frequent words and strings, and the
others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import hashing
from shelfwise.session import materialize

DEPTH = 6  # a string must fit a signed 64-bit number
BRANCH = 3
LEAST_COUNT = 20  # times that a context was met
LEAST_DIVERGENCE = 0.01  # nats between a context's distribution and its suffix's
SMOOTHING = 5.0  # weight of the shorter context, in observations
END = ord("\n")
END_WORD = -1
HELD_WORDS = 1 << 18
HELD_STRINGS = 1 << 21
SLOT_BITS, WAYS = 21, 2  # of the hash table of held strings
BRANCH_BITS = 10  # of the number of a group of branches
ITEMS_AT_A_TIME = 3_000_000  # that a task holds before it adds up equal ones
WORDS, STRINGS = 0, 1
SCORED = "score double, n_tokens long, n_known long, base double, rare array<long>, strings array<long>"


def stream(text: str | None) -> bytes:
    """A text as the model reads it, after a start of end marks."""
    return b"\n" * DEPTH + b" ".join((text or "").encode().lower().split()) + b" \n"


def packed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of some streams with the DEPTH bytes before it, as one number, and whether it is more than a start mark."""
    whole = np.zeros(max(len(data) - DEPTH, 0), np.uint64)
    for k in range(DEPTH + 1):
        whole = (whole << np.uint64(8)) | data[k : len(whole) + k]
    return whole, (whole & np.uint64(0xFFFF)) != np.uint64(END << 8 | END)


def strings(data: np.ndarray) -> np.ndarray:
    """The strings of DEPTH + 1 bytes in some streams; start marks are left out."""
    whole, real = packed(data)
    return whole[real]


def summed(items: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each item once, in order, with the sum of its numbers."""
    item, n = np.concatenate(items), np.concatenate(numbers)
    order = np.argsort(item, kind="stable")
    item = item[order]
    first = np.flatnonzero(np.diff(item, prepend=~item[:1]))
    return item[first], np.add.reduceat(n[order], first) if len(first) else n


def _branched(table: int, item: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Counted items as one row for each group of branches (of words: of hashes)."""
    key = item if table == WORDS else item >> np.uint64(8) & np.uint64((1 << 8 * BRANCH) - 1)
    branch = key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BRANCH_BITS)
    # Strings with the same end lie side by side, which compresses best.
    order = np.argsort(branch << np.uint64(32) | item & np.uint64(0xFFFFFFFF))
    branch = branch[order]
    first = np.flatnonzero(np.diff(branch, prepend=~branch[:1]))
    offsets = pa.array(np.append(first, len(item)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (item[order].view(np.int64), n[order].astype(np.int64))]
    tables = pa.array(np.full(len(first), table, np.int32))
    return pa.RecordBatch.from_arrays([tables, pa.array(branch[first].astype(np.int32)), *lists], ["table", "branch", "item", "n"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and strings of the training texts with their number; strings of other texts count 0 times."""
    found: tuple[list, list] = ([], [])
    for batch in batches:
        for block in hashing.blocks(batch.column("text")):
            rows = slice(block.first, block.first + len(block.offsets) - 1)
            trained = batch.column("trained").to_numpy(zero_copy_only=False)[rows].astype(bool)
            word, at = hashing.word_hashes(block)
            ends = np.full(int(trained.sum()), END_WORD, np.int64).view(np.uint64)
            word, number = np.unique(np.concatenate([word[np.repeat(trained, np.diff(at))], ends]), return_counts=True)
            found[WORDS].append((word, number))
            streams = [stream(t) for t in batch.column("text")[rows].to_pylist()]
            for learns in (True, False):
                string = strings(np.frombuffer(b"".join(s for s, t in zip(streams, trained) if t == learns), np.uint8))
                string, number = np.unique(string, return_counts=True)
                found[STRINGS].append((string, number * learns))
            for table, counted in enumerate(found):
                if sum(len(item) for item, _ in counted) >= ITEMS_AT_A_TIME:
                    counted[:] = [summed(*zip(*counted))]
                    if len(counted[0][0]) >= ITEMS_AT_A_TIME // 2:
                        yield _branched(table, *counted.pop())
    for table, counted in enumerate(found):
        if counted:
            yield _branched(table, *summed(*zip(*counted)))


def _merged(group: pa.Table) -> pa.Table:
    item, n = summed(*([chunk.flatten().to_numpy() for chunk in group[name].chunks] for name in ("item", "n")))
    lists = [pa.array([x], pa.list_(pa.int64())) for x in (item, n)]
    return pa.table([group["table"][:1], *lists], ["table", "item", "n"])


def by_branch(counted: DataFrame) -> DataFrame:
    """Counted items (table, branch, item, n), the last two arrays, with the numbers of equal items added up; one row per table and branch."""
    return materialize(counted.groupBy("table", "branch").applyInArrow(_merged, "table int, item array<long>, n array<long>"))


class Chances(NamedTuple):
    """Sorted strings of one length, and the probability of their last byte after the others.

    `own` is that of the whole context, `best` that of its longest part in the tree.
    """

    string: np.ndarray
    own: np.ndarray
    best: np.ndarray


def deeper(shorter: Chances, string: np.ndarray, n: np.ndarray, depth: int) -> Chances:
    """The chances in contexts of `depth` bytes, from all counted strings with these contexts and the chances one byte shorter."""
    string, at = np.unique(string & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
    times = np.bincount(at, n, len(string))
    parent = np.searchsorted(shorter.string, string & ((1 << 8 * depth) - 1))
    own, best = shorter.own[parent], shorter.best[parent]
    if not len(string):
        return Chances(string, own, best)
    context = string >> 8
    first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
    spread = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(string))))
    total = np.add.reduceat(times, first)
    smoothed = (times + SMOOTHING * own) / (total[spread] + SMOOTHING)
    met = np.where(times > 0, smoothed, 0)
    # All bytes that never followed differ from the shorter context by the same factor.
    others = np.maximum(1 - np.add.reduceat(met, first), 0) * np.log(SMOOTHING / (total + SMOOTHING))
    diverges = np.add.reduceat(met * np.log(smoothed / own), first) + others >= LEAST_DIVERGENCE
    frequent = total >= LEAST_COUNT
    return Chances(string, np.where(frequent[spread], smoothed, own), np.where((frequent & diverges)[spread], smoothed, best))


def trunk(string: np.ndarray, n: np.ndarray) -> Chances:
    """The chances in contexts of BRANCH bytes, from all strings that end so."""
    times = np.bincount(string & 255, n, 256) + 1.0
    chances = Chances(np.arange(256), times / times.sum(), times / times.sum())
    for depth in range(1, BRANCH + 1):
        chances = deeper(chances, string, n, depth)
    return chances


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ending = batch.column("item").flatten().to_numpy() & ((1 << 8 * (BRANCH + 1)) - 1)
        item, n = summed([ending], [batch.column("n").flatten().to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(n)], ["item", "n"])


def _branches(chances: Chances) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strings_, numbers in zip(batch.column("item"), batch.column("n")):
                string, n, found = strings_.values.to_numpy(), numbers.values.to_numpy(), chances
                for depth in range(BRANCH + 1, DEPTH + 1):
                    found = deeper(found, string, n, depth)
                best = found.best[np.searchsorted(found.string, string)]
                yield pa.RecordBatch.from_arrays([pa.array(string), pa.array(n), pa.array(np.log10(best))], ["string", "n", "score"])

    return score


def branch_scores(branches: DataFrame) -> DataFrame:
    """(string, n, score) for each string of whole branches (item, n): log10 probability of the last byte."""
    short = branches.select("item", "n").mapInArrow(_endings, "item long, n long").toArrow()
    chances = trunk(short["item"].to_numpy(), short["n"].to_numpy())
    return branches.select("item", "n").mapInArrow(_branches(chances), "string long, n long, score double")


def string_scores(counted: DataFrame) -> DataFrame:
    """(string, n, score) for each string of `counted` (item, n), one a row: log10 probability of the last byte."""
    context = F.shiftright("item", 8).bitwiseAND((1 << 8 * BRANCH) - 1)
    branch = F.pmod(F.xxhash64(context), F.lit(1 << BRANCH_BITS)).cast("int")
    return branch_scores(by_branch(counted.select(F.lit(STRINGS).alias("table"), branch.alias("branch"), F.array("item").alias("item"), F.array("n").alias("n"))))


class Held(NamedTuple):
    """A hash table of strings: by way and slot, the string and its score."""

    string: np.ndarray
    score: np.ndarray


def slots(string: np.ndarray) -> np.ndarray:
    return (string * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def hold(string: np.ndarray, score: np.ndarray) -> Held:
    """A table of the strings, the first ones preferred; those that find no free slot are left out."""
    held = Held(np.full((WAYS, 1 << SLOT_BITS), END << 8 | END, np.uint64), np.zeros((WAYS, 1 << SLOT_BITS), np.float32))
    for way in range(WAYS):
        slot, first = np.unique(slots(string), return_index=True)
        held.string[way, slot], held.score[way, slot] = string[first], score[first]
        string, score = np.delete(string, first), np.delete(score, first)
    return held


def stream_scores(texts: list[str | None], held: Held) -> tuple[np.ndarray, list[np.ndarray]]:
    """log10 probability of each text over the held strings, and its other strings."""
    streams = [stream(t) for t in texts]
    string, open_ = packed(np.frombuffer(b"".join(streams), np.uint8))
    slot = slots(string)
    score = np.zeros(len(string))
    for way in range(WAYS):
        found = open_ & (held.string[way][slot] == string)
        score[found] = held.score[way][slot[found]]
        open_ &= ~found
    ends = np.maximum(np.cumsum([0] + [len(s) for s in streams]) - DEPTH, 0)
    others = np.flatnonzero(open_)
    return np.diff(np.concatenate([[0], np.cumsum(score)])[ends]), np.split(string[others].view(np.int64), np.searchsorted(others, ends[1:-1]))


def _scorer(strings_held: Held, held: np.ndarray, times: np.ndarray) -> Callable:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [[np.zeros(0)] for _ in range(4)]
            rare: list[np.ndarray] = []
            others: list[np.ndarray] = []
            for block in hashing.blocks(texts):
                scores, left_out = stream_scores(texts.slice(block.first, len(block.offsets) - 1).to_pylist(), strings_held)
                parts[0].append(scores)
                others += left_out
                words, at = hashing.word_hashes(block)
                near = np.minimum(np.searchsorted(held, words), max(len(held) - 1, 0))
                found = held[near] == words if len(held) else np.zeros(len(words), bool)
                value = np.where(found, np.log10(times[near] + 1.0), 0) if len(held) else np.zeros(len(words))
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[at])
                parts[1].append(np.diff(at) + 1)
                parts[2].append(sums(found))
                parts[3].append(sums(value))
                left = np.concatenate([[0], np.cumsum(~found)])[at]
                rare += np.split(words[~found].view(np.int64), left[1:-1])
            score, tokens, known, base = (np.concatenate(p) for p in parts)
            columns = [pa.array(score), pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(rare, pa.list_(pa.int64())), pa.array(others, pa.list_(pa.int64()))]
            yield pa.StructArray.from_arrays(columns, ["score", "n_tokens", "n_known", "base", "rare", "strings"])

    return score


def _least_held(branches: DataFrame) -> int:
    """The least number of times at which a string is held, so that at most HELD_STRINGS are."""
    sizes = branches.select(F.explode("n").alias("n")).where("n > 0").groupBy("n").count().toArrow().sort_by([("n", "descending")])
    fit = int((np.cumsum(sizes["count"].to_numpy()) <= HELD_STRINGS).sum())
    return sizes["n"][fit - 1].as_py() if fit else (1 << 62)


def score_texts(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: `key`, trained, n_tokens, n_known, train_tokens, base_score, score.

    Both models learn from the rows where `training` holds, and score all.
    Tokens are words, runs without ASCII white space with A-Z as a-z, and one
    end; a null text has the end only. `score` is the suffix tree's log10
    probability of the text, base_score that of the unigram model, in which
    n_known tokens were met in training. Without training rows both are
    uniform. Repeated rows each learn and score; other columns are not read.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("trained"), F.col(text).alias("text"))
    counts = by_branch(docs.select("trained", "text").mapInArrow(_counts, "table int, branch int, item array<long>, n array<long>"))
    words = counts.where(F.col("table") == WORDS).select(F.inline(F.arrays_zip(F.col("item").alias("word"), F.col("n").alias("n"))))
    branches = counts.where(F.col("table") == STRINGS)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = (words.where(F.col("word") == END_WORD).first() or (END_WORD, 0))[1]
    held = words.where(F.col("word") != END_WORD).orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    held_words = held["word"].to_numpy().view(np.uint64)
    order = np.argsort(held_words)

    strings_scored = branch_scores(branches)
    frequent = strings_scored.where(F.col("n") >= _least_held(branches)).select("string", "n", F.col("score").cast("float")).toArrow()
    by_number = np.argsort(-frequent["n"].to_numpy(), kind="stable")
    table = hold(frequent["string"].to_numpy().view(np.uint64)[by_number], frequent["score"].to_numpy()[by_number])
    del frequent, by_number

    scorer = F.arrow_udf(_scorer(table, held_words[order], held["n"].to_numpy()[order]), SCORED)
    scored = docs.select("key", "trained", F.monotonically_increasing_id().alias("row"), scorer("text").alias("s"))
    scored = materialize(scored.select("key", "trained", "row", "s.*"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"))
    others = scored.select("row", F.explode("strings").alias("string")).join(strings_scored.select("string", F.col("score").alias("other")), "string")
    others = others.groupBy("row").agg(F.sum("other").alias("other_score"))
    never = math.log10(tokens + distinct + 1)
    return scored.join(rare, "row", "left").join(others, "row", "left").select(
        F.col("key").alias(key),
        "trained",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + math.log10(ends + 1) - F.col("n_tokens") * never).alias("base_score"),
        (F.col("score") + F.coalesce("other_score", F.lit(0.0))).alias("score"),
    )
