"""Finding near copies of texts: MinHash bands propose groups, exact comparison of word shingles settles them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellstream.llm.shared import WordCache, connected, groups, in_groups, saved

words_of = re.compile(r"\w+").findall
BLOCK_SHINGLES, BLOCK_TEXTS = 1 << 21, 2000


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words, case ignored.

    A shorter text with any word is one shingle; a text without words has none.
    """
    words = words_of(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.array([word_hashes[w] for w in words], np.uint64)
    runs = codes[:max(1, len(codes) - width + 1)].copy()
    for k in range(1, min(width, len(codes))):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[k:k + len(runs)]
    return np.unique(runs ^ (runs >> np.uint64(32)))


class WordHashes(WordCache):
    """64-bit hashes of words, from a bounded cache."""

    def __missing__(self, word: str) -> int:
        digest = hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest()
        return self.keep(word, int.from_bytes(digest, "little"))


word_hashes = WordHashes(most=600_000)


def prefix_length(trees: int, longest: int, similarity: float, recall: float) -> int:
    """The longest band at which a pair of this similarity shares one of ``trees`` bands with chance ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def forest_keys(found: list[np.ndarray], trees: int, length: int) -> np.ndarray:
    """Per text and tree, a hash of the first ``length`` MinHashes; texts have one shingle at least."""
    rng = np.random.default_rng(11)
    times, plus = rng.integers(1, 1 << 32, (2, trees * length), np.uint64).astype(np.uint32)
    times |= np.uint32(1)
    keys = np.empty((len(found), trees), np.int64)
    for i, values in enumerate(found):
        low = (values ^ values >> np.uint64(31)).astype(np.uint32)
        least = np.full(trees * length, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(low), 256):
            mixed = low[at:at + 256, None] * times + plus
            np.minimum(least, ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)).min(0), out=least)
        path = np.arange(trees, dtype=np.uint64)
        for step in least.reshape(trees, length).T:
            path = (path ^ path >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9) + step
        keys[i] = path.view(np.int64)
    return keys


def compare(texts: list[tuple[int, int, int, str]], one_block: bool, width: int, similarity: float) -> Iterator[tuple]:
    """Exact links within a block of texts, or between two blocks: (node, linked copies, a node of the same group).

    ``texts`` holds node, copies, block and text.  Sorted by size, the texts
    that can be similar to one stand next to each other.
    """
    rows = sorted(((shingles(t, width), node, copies, block) for node, copies, block, t in texts), key=lambda r: (len(r[0]), r[1]))
    sizes = np.array([len(r[0]) for r in rows])
    _, values = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    nodes, copies, blocks = (np.array([r[k] for r in rows]) for k in (1, 2, 3))
    linked, root = np.zeros(len(rows), np.int64), list(range(len(rows)))
    held = np.zeros(int(values.max()) + 1, np.uint8)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(len(rows) - 1):
        end = int(np.searchsorted(sizes, sizes[i] / similarity + 1e-9, "right"))
        if end <= i + 1:
            continue
        mine = values[starts[i]:starts[i] + sizes[i]]
        held[mine] = 1
        stop = starts[end] if end < len(rows) else len(values)
        both = np.add.reduceat(held[values[starts[i + 1]:stop]], starts[i + 1:end] - starts[i + 1], dtype=np.int64)
        held[mine] = 0
        near = both >= similarity * (sizes[i] + sizes[i + 1:end] - both) - 1e-9
        if not one_block:
            near &= blocks[i + 1:end] != blocks[i]
        for j in np.flatnonzero(near) + i + 1:
            a, b = top(i), top(int(j))
            root[max(a, b)] = min(a, b)
        linked[i] += copies[i + 1:end][near].sum()
        linked[i + 1:end][near] += copies[i]
    for i in np.flatnonzero(linked):
        yield int(nodes[i]), int(linked[i]), int(nodes[top(int(i))])


def near_copies(docs: DataFrame, width: int = 5, similarity: float = 0.8, trees: int = 32, longest: int = 12,
                recall: float = 0.9999) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``similarity`` or more.

    1. Equal texts become one node, so copies cost nothing further.
    2. Every node gets ``trees`` bands of MinHashes, each hashed into one key.
       Bands are as long as they can be while a pair at the threshold shares
       one with chance ``recall``.  Nodes that share a key are tied to
       its smallest node, which proposes groups with few ties and no pairs.
    3. Within a proposed group all texts are compared exactly.  Large groups
       are split into blocks, and each pair of blocks is a task of bounded size.

    ``docs`` has doc_id and text; other columns are dropped.  Texts without a
    word are linked with nothing.  Returns one row per row of ``docs``: doc_id,
    text_key (a digest of the text), n_links (other rows directly linked, equal
    texts included) and group_id (smallest doc_id that links lead to, null last).
    """
    length = prefix_length(trees, longest, similarity, recall)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes.in_use()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shingles(t.as_py(), width) for t in part["text"]]
                some = [i for i, s in enumerate(found) if len(s)]
                keys = dict(zip(some, forest_keys([found[i] for i in some], trees, length)))
                yield pa.record_batch([part["doc_id"], part["text_key"], pa.array([len(s) for s in found], pa.int64()),
                                       pa.array([keys.get(i, []) for i in range(len(found))], pa.list_(pa.int64()))],
                                      ["doc_id", "text_key", "size", "tries"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.md5("text"))
    sketched = saved(keyed.select("doc_id", "text_key", "text")
                     .mapInArrow(sketch, "doc_id long, text_key string, size long, tries array<long>"), "sketches")
    nodes = saved(sketched.groupBy("text_key", "size").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")
    one_each = sketched.join(nodes, ["text_key", "size"]).where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    shared = one_each.select("node", F.explode("tries").alias("prefix"))
    least = shared.groupBy("prefix").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most")
    # A node's smallest nodes are tied to the smallest of them: the same groups with far fewer ties.
    ties = (shared.join(least.drop("most"), "prefix").groupBy("node")
            .agg(F.min("a").alias("a"), F.collect_set("a").alias("others")))
    proposed = connected(ties.select("a", F.explode(F.array_append("others", F.col("node"))).alias("b")))

    members = nodes.join(proposed.withColumnRenamed("id", "node"), "node")
    blocks = F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).alias("blocks")
    members = (members.join(members.groupBy("component").agg(blocks), "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "node", "copies", "block", "text_key", "first_id"))
    texts = (keyed.join(members, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .select("component", "low", "high", "node", "copies", "block", "text"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), rows in groups(batches, 3):
            distinct = list({row[3]: row[3:] for row in rows}.values())
            if len(distinct) > 1 and (found := list(compare(distinct, low == high, width, similarity))):
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["node", "linked", "near"])

    linked = saved(in_groups(texts, "component", "low", "high").mapInArrow(links, "node long, linked long, near long"), "linked")
    joined = connected(linked.select(F.col("node").alias("a"), F.col("near").alias("b"))).withColumnRenamed("id", "node")
    counts = linked.groupBy("node").agg(F.sum("linked").alias("linked"))
    found = (nodes.join(counts, "node", "left").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("smallest"))
    found = found.join(smallest, "component").select(
        "text_key", "size", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "smallest")
    some = F.col("size") > 0
    return sketched.select("doc_id", "text_key", "size").join(found, ["text_key", "size"]).select(
        "doc_id", "text_key", F.when(some, F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(some, F.col("smallest")).otherwise(F.col("doc_id")).alias("group_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest doc_id, and one row only if it repeats.

    Columns are those of ``docs``.  Texts without a word are all kept.
    """
    kept = (near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("group_id")))
            .select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct())
    key, some = F.md5(F.coalesce("text", F.lit(""))), F.coalesce("text", F.lit("")).rlike(r"(?U)\w")
    rows = (docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("kept_id"), key.alias("kept_key"),
                        some.alias("some"))
            .join(kept.withColumnsRenamed({"kept_id": "id", "kept_key": "key"}),
                  F.col("kept_id").eqNullSafe(F.col("id")) & (F.col("kept_key") == F.col("key")), "left_semi"))
    first = F.row_number().over(Window.partitionBy("kept_id", "kept_key").orderBy("kept_id"))
    return rows.withColumn("n", first).where("n = 1 or not some").select("row.*")
