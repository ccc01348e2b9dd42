"""Quality rules whose cut-offs follow each language and source.

Every document gets a few measures that grow as text turns into junk. Per
language and source, a quantile sketch of each measure gives the level of
its better texts and their spread; a document is rejected when a measure
lies far above that level. Sketches merge, so small sources use the sketch
of their whole language, and rare languages that of all documents.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = b" \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]

FEWEST_WORDS = 50
# Measures and the least distance from a group's level that counts as far.
MEASURES = {"symbol_share": 0.04, "capital_share": 0.25, "repeat_share": 0.4, "dup_line_share": 0.35}
FEW_LINES = 5  # added to a text's lines, so that a repeat or two in a short text weigh little
LEVEL, LOW = 0.25, 0.05  # quantiles: junk may fill three quarters of a group
SPREADS = 4
ENOUGH = 200  # documents for a sketch of its own
MOST_BROADCAST_GROUPS = 50_000


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_counts(text: str | None) -> dict[str, int]:
    """The counts of one text; words are runs without ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: len(data) - len(data.translate(None, chars))
    return {
        "n_words": len(words),
        "word_chars": len(text or "") - without(SPACES),
        "n_symbols": without(SYMBOLS),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_capitals": without(CAPITALS),
    }


def _counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([(name, pa.int64()) for name in COUNTS])
    for texts in batches:
        yield pa.array([text_counts(text.as_py()) for text in texts], kind)


def add_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of COUNTS; a null text counts as empty, columns of these names are replaced."""
    counts = F.arrow_udf(_counts, ", ".join(f"{name} long" for name in COUNTS))
    counted = docs.drop(*COUNTS).withColumn("_counts", counts(F.col(text)))
    return counted.withColumns({name: F.col(f"_counts.{name}") for name in COUNTS}).drop("_counts")


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", F.col("n_lines") + FEW_LINES),
    }


def group_limits(counted: DataFrame) -> DataFrame:
    """lang, source and the highest accepted value of each measure."""
    measured = counted.where(F.col("n_words") >= FEWEST_WORDS).select("lang", "source", *[c.alias(m) for m, c in _measures().items()])
    own = materialize(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]))
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    wider = own.groupBy("lang").agg(*merged)
    widest = own.agg(*merged)

    def limits(name: str) -> Column:
        def limit(measure: str) -> Column:
            at = lambda rank: F.kll_sketch_get_quantile_double(F.col(f"{name}.{measure}"), F.lit(rank))
            return at(LEVEL) + F.greatest(F.lit(MEASURES[measure]), SPREADS * (at(LEVEL) - at(LOW)))

        return F.struct(*[limit(m).alias(m) for m in MEASURES])

    chosen = F.when(F.col("own.n") >= ENOUGH, limits("own")).when(F.col("wider.n") >= ENOUGH, limits("wider")).otherwise(limits("widest"))
    return (
        own.alias("own")
        .join(wider.alias("wider"), F.col("own.lang").eqNullSafe(F.col("wider.lang")))
        .crossJoin(F.broadcast(widest).alias("widest"))
        .select(F.col("own.lang").alias("_lang"), F.col("own.source").alias("_source"), chosen.alias("_limits"))
    )


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts, base_failed and kept to documents with lang and source.

    Texts of fewer than 50 words, or with more than half of them in repeated
    three-word windows, fail whatever their group. The others are kept
    unless a measure exceeds their group's limit. A null language or source
    is a group like others.
    """
    counted = add_counts(docs.drop("base_failed", "kept"), text)
    limits = materialize(group_limits(counted))
    if limits.count() <= MOST_BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = functools.reduce(Column.__and__, [c <= F.col(f"_limits.{m}") for m, c in _measures().items()])
    return (
        counted.join(limits, same_group, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & within)
        .drop("_lang", "_source", "_limits")
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns only."""
    return judge(docs, text).where("kept").select(docs.columns)
