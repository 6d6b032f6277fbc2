"""Packing documents into training sequences of power-of-two lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstream.llm.word_ids import text_ids

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as full sequences and then falling powers of two, e.g. 11 with 4 at most: 4, 4, 2, 1."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two, ``longest`` (itself one) at most.

    Each sequence holds ids of one document only and needs no padding.  Train
    on one length at a time: write the result partitioned by ``length``, and
    every folder is a bucket of equal sequences.  No row is shuffled.

    ``docs`` has doc_id and text; other columns are ignored.  A null or empty
    text gives the end id alone; repeated rows are packed once each; a null
    doc_id is kept.  Returns doc_id, start, length, doc_tokens, ids (unsigned
    little-endian 32-bit integers), sequence_id (unique in the result) and
    offset (0: a piece fills its sequence).
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, schema = text_ids(tokenizer).in_use(), pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                                                         ("length", pa.int64()), ("doc_tokens", pa.int64()),
                                                         ("ids", pa.binary())])
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py()) + end
                start, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens, longest):
                    rows.append((doc_id, start, length, tokens, ids[4 * start:4 * (start + length)]))
                    start += length
                held += len(ids)
                if held > 1 << 23:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))
