"""Byte-level BPE encoding and decoding through a table of distinct words.

Spark splits each text into words (a run of non-space characters with the
space before it, or a run of white space). Inside a task the words of a
batch form a table of distinct words; each is encoded once and its ids are
joined back by position. Decoding joins ids with the vocabulary's pieces.
Nothing is shuffled, so a frequent word or a hot source costs no more than
others.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as the tokenizer's own split pattern understands it.
SPACE = r"\t-\r \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WORD = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
# The published split pattern of this family of vocabularies.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS_PER_GATHER = 500


def default_tokenizer(name: str) -> str:
    """Path of tokenizer file `name` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_values() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, reversed."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def load(path: str):
    """(encoder, special tokens by text, bytes of each id) of a tokenizer file; once per process."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    value = byte_values()
    ranks = {bytes(value[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    pieces = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    for text, i in special.items():
        pieces[i] = text.encode()
    encoder = tiktoken.Encoding(os.path.basename(path), pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return encoder, special, pieces


def split_words(text: Column, special: list[str]) -> Column:
    """The words of a text; special tokens are words of their own and end the text before them."""
    parts = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    for token in special:
        between = F.split(text, "\\Q" + token + "\\E", -1)
        cut = F.transform(
            between,
            lambda part, i: F.concat(
                F.when(i > 0, F.array(F.lit(token))).otherwise(F.array().cast("array<string>")),
                F.regexp_extract_all(part, F.lit(WORD), F.lit(0)),
            ),
        )
        parts = F.when(F.contains(text, F.lit(token)), F.flatten(cut)).otherwise(parts)
    return parts


def join_by_position(rows: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The lists `values[offsets[r]:offsets[r + 1]]` of `rows`, one after the other."""
    lengths = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0)
    return values[at + np.repeat(offsets[rows] - (ends - lengths), lengths)]


def _word_encoder(path: str) -> Callable:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, _, _ = load(path)
        for words in batches:
            starts = words.offsets.to_numpy().astype(np.int64)
            table = words.flatten().dictionary_encode()
            ids = [encoder.encode(w, allowed_special="all") for w in table.dictionary.to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int64)
            values = np.fromiter((i for x in ids for i in x), np.int32, offsets[-1])
            word = table.indices.to_numpy(zero_copy_only=False)
            starts = starts - starts[0]
            found, ends = [], np.concatenate([[0], np.cumsum((offsets[1:] - offsets[:-1])[word])]).astype(np.int32)
            for k in range(0, len(words), DOCUMENTS_PER_GATHER):
                block = word[starts[k] : starts[min(k + DOCUMENTS_PER_GATHER, len(words))]]
                found.append(join_by_position(block, offsets, values))
            yield pa.ListArray.from_arrays(pa.array(ends[starts]), pa.array(np.concatenate(found) if found else values[:0]))

    return encode


def encode(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add `out`, the token ids of `text` without begin or end tokens.

    A null or empty text has no ids. Strings of special tokens inside a text
    become those tokens, as the tokenizer file sets by default. A column
    named `out` is replaced; all others stay.
    """
    ids = F.arrow_udf(_word_encoder(tokenizer), "array<int>")
    return docs.withColumn(out, ids(split_words(F.coalesce(F.col(text), F.lit("")), list(load(tokenizer)[1]))))


def _piece_join(path: str) -> Callable:
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, _, pieces = load(path)
        pieces = pa.array([*pieces, b""], pa.binary())
        for ids in batches:
            texts = []
            for k in range(0, len(ids), DOCUMENTS_PER_GATHER):
                block = ids.slice(k, DOCUMENTS_PER_GATHER)
                flat = block.flatten()
                known = np.asarray(flat.fill_null(-1))
                known = np.where((known >= 0) & (known < len(pieces) - 1), known, len(pieces) - 1)
                joined = pieces.take(pa.array(known))
                _, offsets, data = joined.buffers()
                at = np.frombuffer(offsets, np.int32, len(joined) + 1)
                lengths = np.asarray(pc.list_value_length(block).fill_null(0))
                cuts = at[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
                data = memoryview(data) if data else b""
                texts += [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            yield pa.array(texts, pa.string())

    return decode


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """Add `out`, the text of the token ids in `ids`, special tokens included.

    No ids (or null) give an empty text; ids outside the vocabulary give
    nothing; bytes that form no character become U+FFFD.
    """
    return docs.withColumn(out, F.arrow_udf(_piece_join(tokenizer), "string")(F.col(ids)))
