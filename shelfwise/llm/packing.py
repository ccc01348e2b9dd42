"""Packing documents into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are powers of two:
as many of the full sequence length as fit, then the binary digits of the
rest. Each piece is a sequence of its own, so no sequence crosses documents
and none needs padding; sequences of one length form a bucket, and training
takes each batch from one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe

END_ID = 0


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """The power-of-two lengths that sum to `tokens`, none above `longest`."""
    digits = [1 << b for b in reversed(range(longest.bit_length() - 1)) if tokens % longest >> b & 1]
    return [longest] * (tokens // longest) + digits


def _packer(path: str, longest: int, end_id: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _, _ = byte_bpe.load(path)
        for batch in batches:
            for k in range(0, len(batch), byte_bpe.DOCUMENTS_PER_GATHER):
                block = batch.slice(k, byte_bpe.DOCUMENTS_PER_GATHER)
                ids, row, start, length, total = [], [], [], [], []
                for i, text in enumerate(block.column("text").to_pylist()):
                    ids += [encoder.encode_to_numpy(text or "", allowed_special="all"), [end_id]]
                    tokens = len(ids[-2]) + 1
                    pieces = piece_lengths(tokens, longest)
                    row += [i] * len(pieces)
                    start += [0, *np.cumsum(pieces[:-1]).tolist()]
                    length += pieces
                    total += [tokens] * len(pieces)
                # The pieces follow one another, so they share one buffer of ids.
                data = np.concatenate(ids).astype("<u4")
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id").take(pa.array(row)),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
                        pa.array(total, pa.int64()),
                    ],
                    ["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return pack


def pack(docs: DataFrame, tokenizer: str, longest: int = 1024, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    `longest` is a power of two. `ids` holds little-endian unsigned 32-bit
    token ids, a document's last one being `end_id`; `start` counts its ids
    before the piece. `length` names the bucket. A null or empty text is the
    end id alone; repeated rows are packed each. Other columns of `docs` are
    not read.
    """
    if longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")
    columns = docs.select(F.col("doc_id"), F.col("text"))
    key = columns.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, start long, length long, ids binary, doc_tokens long"
    return (
        columns.mapInArrow(_packer(tokenizer, longest, end_id), schema)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length."""
    sequences.write.partitionBy("length").parquet(path)
