"""Counting subword tokens with a finite-state transducer.

The merge rules of a BPE piece model are compiled into a deterministic
transducer over characters. A state stands for what the next characters can
still depend on: the longest suffix that begins a piece, and, for each
position in it, the last token up to there and the tokens so far. Each
transition carries the change in the number of tokens, so the count of a
text is the sum along its path. States are made when first reached.

A text is cut into chunks. The map of a chunk says what it adds to the
count whatever comes before it: only its first unit (white space and the
characters after it) depends on that, and only its last unit matters to what
follows. Maps compose associatively, so they are combined pairwise.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
CHUNK = 1 << 16
MOST_STATES = 200_000
MOST_UNITS = 300_000


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces of a short text: the best-scored neighbours merge first, the left ones among equals."""
    parts = list(text)
    while True:
        pairs = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        if not pairs:
            return parts
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


class Transducer:
    """Token counts of texts under a piece model's scores."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in scores):
            raise ValueError("pieces that go on after a space or line end are not supported")
        self.scores = scores
        self.beginnings = {piece[:n] for piece in scores for n in range(1, len(piece))} | {""}
        self.neighbours: dict[tuple[str | None, str], bool] = {}
        self.restart()

    def restart(self) -> None:
        self.ids = {("", (None,), (0,)): 0}
        self.states = [("", (None,), (0,))]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def follows(self, before: str | None, piece: str) -> bool:
        """Whether `piece` can be the token after `before`."""
        known = self.neighbours.get((before, piece))
        if known is None:
            known = merged((before or "") + piece, self.scores) == ([before, piece] if before else [piece])
            self.neighbours[before, piece] = known
        return known

    def move(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the change in the count, compiled on first use."""
        suffix, tokens, counts = self.states[state]
        if char not in self.scores:
            found = (0, len(char.encode("utf-8", "surrogatepass")))  # spelled in bytes; nothing merges across it
        else:
            longer = suffix + char
            size = next(n for n in range(1, len(longer) + 1) if longer[-n:] in self.scores and self.follows(tokens[n - 1], longer[-n:]))
            change = counts[size - 1] + 1
            kept = next(n for n in range(len(longer), -1, -1) if longer[len(longer) - n :] in self.beginnings)
            key = (longer[len(longer) - kept :], (longer[-size:], *tokens[:kept]), (0, *(c - change for c in counts[:kept])))
            if key not in self.ids:
                self.ids[key] = len(self.states)
                self.states.append(key)
                self.moves.append({})
            found = (self.ids[key], change)
        self.moves[state][char] = found
        return found

    def count(self, text: str) -> int:
        if len(self.states) > MOST_STATES:
            self.restart()
        state = total = 0
        for char in text:
            state, change = self.moves[state].get(char) or self.move(state, char)
            total += change
        return total


class Counts(dict):
    """Token counts of units met before; starts anew when full."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, unit: str) -> int:
        if len(self) >= MOST_UNITS:
            self.clear()
        self[unit] = n = self.transducer.count(unit)
        return n

    def total(self, text: str) -> int:
        return sum(map(self.__getitem__, UNIT.findall(text)))


class ChunkMap(NamedTuple):
    """What a chunk does to a count; `last` is None if the chunk has one unit."""

    first: str
    between: int
    last: str | None


def chunk_map(chunk: str, counts: Counts) -> ChunkMap:
    units = UNIT.findall(chunk)
    if len(units) < 2:
        return ChunkMap(chunk, 0, None)
    return ChunkMap(units[0], sum(map(counts.__getitem__, units[1:-1])), units[-1])


def compose(a: ChunkMap, b: ChunkMap, counts: Counts) -> ChunkMap:
    if a.last is None and b.last is None:
        return chunk_map(a.first + b.first, counts)
    if a.last is None:
        joined = chunk_map(a.first + b.first, counts)
        if joined.last is None:
            return ChunkMap(joined.first, b.between, b.last)
        return ChunkMap(joined.first, joined.between + counts.total(joined.last) + b.between, b.last)
    joined = chunk_map(a.last + b.first, counts)
    if b.last is not None:
        return ChunkMap(a.first, a.between + counts.total(a.last + b.first) + b.between, b.last)
    if joined.last is None:
        return ChunkMap(a.first, a.between, joined.first)
    return ChunkMap(a.first, a.between + counts.total(joined.first) + joined.between, joined.last)


def count_tokens(text: str, counts: Counts, chunk: int = CHUNK) -> int:
    """Tokens of a whole text, from its chunks' maps combined pairwise."""
    if not text:
        return 0
    text = SPACE + text.replace(" ", SPACE)
    if len(text) <= chunk:
        return counts.total(text)
    maps = [chunk_map(text[k : k + chunk], counts) for k in range(0, len(text), chunk)]
    while len(maps) > 1:
        pairs = zip(maps[::2], maps[1::2])
        maps = [*(compose(a, b, counts) for a, b in pairs), *maps[len(maps) & ~1 :]]
    return counts.total(maps[0].first) + maps[0].between + counts.total(maps[0].last or "")


@functools.lru_cache(maxsize=2)
def load(path: str) -> Counts:
    """The compiled model of a sentencepiece BPE file; once per process."""
    from sentencepiece import sentencepiece_model_pb2 as model

    spec = model.ModelProto()
    with open(path, "rb") as f:
        spec.ParseFromString(f.read())
    rules = spec.normalizer_spec
    if not (spec.trainer_spec.byte_fallback and rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces):
        raise ValueError("only models with byte fallback and unchanged white space are supported")
    return Counts(Transducer({p.piece: p.score for p in spec.pieces if p.type == p.NORMAL}))


def _counter(path: str) -> Callable:
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = load(path)
        for texts in batches:
            yield pa.array([count_tokens(text.as_py() or "", counts) for text in texts], pa.int64())

    return count


def add_token_counts(docs: DataFrame, model: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add `out`, the tokens of `text` under a sentencepiece BPE model.

    Begin and end tokens are not counted; a null or empty text has none. A
    column named `out` is replaced, all others stay.
    """
    return docs.withColumn(out, F.arrow_udf(_counter(model), "long")(F.col(text)))
