"""Token files: ids of a corpus in canonical Huffman code, readable block by block.

A file is a Parquet table whose rows are blocks.  A block holds whole documents
and is decoded without any other block:

* ``file``, ``block``: the writing task and the block's number within it; in this order documents ascend by doc_id
* ``first``: ids in earlier blocks of the same file
* ``doc_ids``, ``doc_tokens``, ``doc_bytes``: one entry per document
* ``marks``: the bit offset, within its document, of every ``EVERY``-th id (little-endian unsigned 64-bit)
* ``payload``: the documents' codes, each document starting on a byte

The folder ``code`` beside the blocks holds the code length of every id that occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellstream.llm.word_ids import text_ids

EVERY = 256
LONGEST_CODE = 20
BLOCK_IDS = 1 << 20
BLOCKS = ("file int, block long, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "doc_bytes array<long>, marks binary, payload binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for ids with these counts (package-merge); 0 where unused."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths, n = np.zeros(len(counts), np.uint8), len(used)
    if n < 2:
        lengths[used] = 1
        return lengths
    if n > 1 << longest:
        raise ValueError(f"{n} ids do not fit codes of {longest} bits")
    weights = counts[used].astype(np.float64)
    row, single = weights, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        row = both[order]
        single.append(order < n)
    taken = 2 * n - 2
    for level in reversed(single):
        alone = int(level[:taken].sum())
        lengths[used[:alone]] += 1
        taken = 2 * (taken - alone)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes in order of (length, id), and the id and length that each ``LONGEST_CODE``-bit window starts with."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(np.int64(1), LONGEST_CODE - lengths[order].astype(np.int64))
    starts = np.cumsum(spans) - spans
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (LONGEST_CODE - lengths[order].astype(np.int64))
    table = np.zeros(1 << LONGEST_CODE, np.uint32)
    table[:int(spans.sum())] = np.repeat(order, spans)
    return codes, table, lengths[table]


def encode(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
    """Codes of documents laid end to end, each from a byte's start: the bytes, bytes per document, and its marks."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    firsts = np.cumsum(sizes) - sizes
    before = np.concatenate([[0], ends])[firsts]
    doc_bytes = (np.concatenate([[0], ends])[firsts + sizes] - before + 7) // 8
    at = ends - bits - np.repeat(before, sizes)
    within = np.arange(len(ids)) - np.repeat(firsts, sizes)
    place = at + np.repeat(8 * (np.cumsum(doc_bytes) - doc_bytes), sizes)
    # A code touches one 32-bit word or two.  Bits of different codes never overlap, so sums join them.
    word, wide = place >> 5, codes[ids] << (64 - (place & 31) - bits).astype(np.uint64)
    n = (int(doc_bytes.sum()) + 3) // 4 + 1
    out = (np.bincount(word, (wide >> np.uint64(32)).astype(np.float64), n)
           + np.bincount(word + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), n + 1)[:n])
    return out.astype(">u4").tobytes()[:int(doc_bytes.sum())], doc_bytes, at, within % EVERY == 0


def decode(payload: bytes, starts: np.ndarray, counts: np.ndarray, table: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The ids after every mark: ``counts`` ids from each bit offset in ``starts``, all marks side by side."""
    data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order].astype(np.int64), counts[order]
    places = (np.cumsum(counts) - counts)[order]
    out = np.empty(int(counts.sum()), np.uint32)
    for k in range(int(left[0]) if len(left) else 0):
        live = np.searchsorted(-left, -k)  # marks that have more than k ids
        at, places = at[:live], places[:live]
        seen = window[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - LONGEST_CODE)
        out[places + k] = table[seen]
        at = at + widths[seen]
    return out


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every document of ``docs`` (doc_id, text) to token files under ``folder``, a new folder.

    Texts are encoded whole and followed by ``end_id``; a null text counts as
    empty.  Documents are in ascending doc_id order, null first; repeated ids
    follow each other, shorter texts first.  Ids are kept in a staging table,
    whose last row per task counts them, so texts are encoded and counted once.
    Staged ids are dealt out in order before any is written in Huffman code.
    """
    spark = docs.sparkSession
    end = end_id.to_bytes(4, "little")
    max_id = max(text_ids(tokenizer).tokenizer.get_vocab_size() - 1, end_id)
    kind = "<u2" if max_id < 1 << 16 else "<u4"

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = text_ids(tokenizer).in_use(), np.zeros(max_id + 1, np.int64)
        row = lambda **columns: pa.record_batch([columns.get(f.name, pa.nulls(len(next(iter(columns.values()))), f.type)) for f in staging], staging)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = [np.frombuffer(of(t.as_py()) + end, "<u4").astype(kind) for t in part["text"]]
                total += np.bincount(np.concatenate(ids), minlength=max_id + 1)
                yield row(doc_id=part["doc_id"], tokens=pa.array([len(x) for x in ids]), ids=pa.array([x.tobytes() for x in ids]))
        used = np.flatnonzero(total)
        yield row(counted=pa.array([used], pa.list_(pa.int64())), counts=pa.array([total[used]], pa.list_(pa.int64())))

    staging = pa.schema([("doc_id", pa.int64()), ("tokens", pa.int64()), ("ids", pa.binary()),
                         ("counted", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(to_ids, "doc_id long, tokens long, ids binary, counted array<long>, counts array<long>").write.option("compression", "zstd").parquet(f"{folder}/staging"))
    staged = spark.read.parquet(f"{folder}/staging")

    # One row per vocabulary entry at most.
    seen = (staged.where("tokens is null").select(F.explode(F.arrays_zip("counted", "counts")).alias("c"))
            .groupBy(F.col("c.counted").alias("id")).agg(F.sum("c.counts").alias("n")).toPandas())
    counts = np.zeros(max_id + 1, np.int64)
    counts[seen["id"].to_numpy(int)] = seen["n"]
    lengths = code_lengths(counts)
    codes, _, _ = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    (spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int")
     .coalesce(1).write.parquet(f"{folder}/code"))

    def to_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                raw = part["ids"].to_pylist()
                sizes = np.array([len(x) for x in raw], np.int64) // np.dtype(kind).itemsize
                data, doc_bytes, at, marked = encode(np.frombuffer(b"".join(raw), kind), sizes, codes, lengths)
                ends, last = np.cumsum(doc_bytes), np.cumsum(sizes)
                yield pa.record_batch({
                    "file": part["file"], "doc_id": part["doc_id"], "tokens": pa.array(sizes),
                    "codes": pa.array([data[e - n:e] for e, n in zip(ends, doc_bytes)], pa.binary()),
                    "marks": pa.array([at[e - n:e][marked[e - n:e]].astype("<u8").tobytes()
                                       for e, n in zip(last, sizes)], pa.binary())})

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, first, block, file = [], 0, 0, 0, 0

        def out() -> pa.RecordBatch:
            ids, sizes, codes, marks = zip(*held)
            row = (file, block, first, tokens, ids, sizes, [len(x) for x in codes], b"".join(marks), b"".join(codes))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), *3 * [pa.list_(pa.int64())], pa.binary(), pa.binary())
            names = ("file", "block", "first", "n_tokens", "doc_ids", "doc_tokens", "doc_bytes", "marks", "payload")
            return pa.record_batch([pa.array([x], k) for x, k in zip(row, kinds)], names)

        for batch in batches:
            file = batch["file"][0].as_py() if batch.num_rows else file
            for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "tokens", "codes", "marks"))):
                held.append(row)
                tokens += row[1]
                if tokens >= BLOCK_IDS:
                    yield out()
                    held, first, tokens, block = [], first + tokens, 0, block + 1
        if held:
            yield out()

    order = ["doc_id", "tokens", F.xxhash64("ids")]
    (staged.where("tokens is not null").select("doc_id", "tokens", "ids")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("file", F.spark_partition_id())
     .mapInArrow(lambda batches: to_blocks(to_codes(batches)), BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files under ``folder``: doc_id, start (ids of all documents before it), n_tokens, ids.

    ids holds little-endian unsigned 32-bit integers, the end id included.
    """
    code = spark.read.parquet(f"{folder}/code").toPandas()  # one row per vocabulary entry
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"].to_numpy(int)] = code["bits"]

    def to_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table, widths = canonical_codes(lengths)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                sizes, doc_bytes = np.array(row["doc_tokens"]), np.array(row["doc_bytes"])
                marks = -(-sizes // EVERY)
                counts = np.full(int(marks.sum()), EVERY)
                counts[np.cumsum(marks) - 1] = sizes - EVERY * (marks - 1)
                starts = np.frombuffer(row["marks"], "<u8").astype(np.int64)
                starts = starts + np.repeat(8 * (np.cumsum(doc_bytes) - doc_bytes), marks)
                data = decode(row["payload"], starts, counts, table, widths).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                yield pa.record_batch({
                    "file": pa.array([row["file"]] * len(sizes), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "within": pa.array(row["first"] + ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids": pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends, sizes)], pa.binary())})

    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per writing task, so small enough to broadcast.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    return (blocks.mapInArrow(to_docs, "file int, doc_id long, within long, n_tokens long, ids binary")
            .join(F.broadcast(files), "file").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids"))


