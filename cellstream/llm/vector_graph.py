"""Finding near copies of embeddings by search in a pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstream.llm.shared import connected, groups, in_groups, saved


def units(vectors: list[bytes]) -> np.ndarray:
    """Vectors (64-bit floats) scaled to length 1."""
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_graph(rows: np.ndarray, nearest: int = 32, degree: int = 16, slack: float = 1.2) -> np.ndarray:
    """Edges (from, to) of a robust-pruned graph over unit vectors.

    Each row looks at its ``nearest`` others.  It takes the closest one, drops
    those that are ``slack`` times closer to that one than to the row, and goes
    on with the rest.  Edges run both ways.  More than ``nearest`` rows that lie
    close together may have no edge to the others (see ``parts``).
    """
    n, nearest = len(rows), min(nearest, len(rows) - 1)
    if nearest < 1:
        return np.zeros((0, 2), np.int64)
    edges = []
    for at in range(0, n, 512):
        own = np.arange(at, min(at + 512, n))
        likeness = rows[own] @ rows.T
        likeness[np.arange(len(own)), own] = -2
        near = np.argpartition(-likeness, nearest - 1, 1)[:, :nearest]
        value = np.take_along_axis(likeness, near, 1)
        order = np.argsort(-value, 1)
        near, value = np.take_along_axis(near, order, 1), np.take_along_axis(value, order, 1)
        between = rows[near] @ rows[near].transpose(0, 2, 1)
        alive, taken = np.ones(near.shape, bool), np.zeros(len(own), int)
        for k in range(nearest):
            chosen = alive[:, k] & (taken < degree)
            taken += chosen
            edges.append(np.stack([own[chosen], near[chosen, k]], 1))
            alive[chosen] &= slack * (1 - between[chosen, k]) > 1 - value[chosen]
    there = np.concatenate(edges)
    return np.unique(np.concatenate([there, there[:, ::-1]]), axis=0)


def parts(n: int, edges: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the smallest row that ``edges`` (both ways) lead to."""
    label = np.arange(n)
    while True:
        lower = label.copy()
        np.minimum.at(lower, edges[:, 0], label[edges[:, 1]])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def range_search(rows: np.ndarray, edges: np.ndarray, queries: np.ndarray, starts: np.ndarray, least: float,
                 beam: int = 24, slack: float = 0.15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query number, row number) whose cosine is ``least`` or more, found in a connected graph.

    A search starts at the medoid, the row closest to the mean, and at the
    query's row in ``starts`` (-1: none).  Each step follows the rows that were
    seen but not yet followed, if they are among the ``beam`` closest or within
    ``slack`` of the range, so a range of any size is walked to its edge.
    """
    edges = edges[np.argsort(edges[:, 0], kind="stable")]
    degree = np.bincount(edges[:, 0], minlength=len(rows))
    first = np.cumsum(degree) - degree
    medoid = int(np.argmax(rows @ rows.mean(0)))
    for at in range(0, len(queries), 64):
        own = queries[at:at + 64]
        seen = np.full((len(own), len(rows)), -2.0)
        new = np.zeros(seen.shape, bool)
        new[:, medoid] = True
        new[np.arange(len(own)), np.where(starts[at:at + 64] < 0, medoid, starts[at:at + 64])] = True
        open_ = np.zeros(seen.shape, bool)
        while new.any():
            query, row = np.nonzero(new)
            seen[query, row] = np.einsum("nd,nd->n", own[query], rows[row])
            open_ |= new
            edge = -np.partition(-seen, beam - 1, 1)[:, beam - 1:beam] if len(rows) > beam else -2.0
            follow = open_ & (seen >= np.minimum(edge, least - slack))
            open_ &= ~follow
            query, row = np.nonzero(follow)
            many = degree[row]
            lists = np.repeat(first[row] - np.cumsum(many) + many, many) + np.arange(many.sum())
            new = np.zeros(seen.shape, bool)
            new[np.repeat(query, many), edges[lists, 1]] = True
            new &= seen == -2
        query, found = np.nonzero(seen >= least)
        yield query + at, found


def near_rows(rows: np.ndarray, edges: np.ndarray, least: float, small: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers whose cosine is ``least`` or more, each row being searched for in every part of the graph.

    Rows in parts of up to ``small`` rows are compared directly, which costs
    less than walking each of these parts.
    """
    label = parts(len(rows), edges)
    size = np.bincount(label, minlength=len(rows))
    few = np.flatnonzero(size[label] <= small)
    for at in range(0, len(rows) if len(few) else 0, 256):
        query, found = np.nonzero(rows[at:at + 256] @ rows[few].T >= least)
        yield query + at, few[found]
    for part in np.flatnonzero(size > small):
        inside = np.flatnonzero(label == part)
        place = np.full(len(rows), -1)
        place[inside] = np.arange(len(inside))
        for query, found in range_search(rows[inside], place[edges[label[edges[:, 0]] == part]], rows, place, least):
            yield query, inside[found]


def link_pairs(vectors: DataFrame, least: float, overlap: int, shard_rows: int, most_shards: int) -> DataFrame:
    """Pairs (a, b), a < b, of nodes whose cosine is ``least`` or more, as the graph search finds them."""
    n = vectors.count()
    shards = min(most_shards, -(-n // shard_rows))
    # Centres are a hashed sample of the vectors, so dense regions get more of them and shards stay even.
    centres = [r["vector"] for r in vectors.orderBy(F.xxhash64("node")).select("vector").limit(shards).collect()]
    spread = vectors.sparkSession.sparkContext.broadcast(units(centres))  # ``most_shards`` vectors at most

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                likeness = units(part["vector"].to_pylist()) @ spread.value.T
                take = min(overlap, likeness.shape[1])
                shard = np.argpartition(-likeness, take - 1, 1)[:, :take].reshape(-1)
                rows = pa.array(np.repeat(np.arange(part.num_rows), take))
                yield pa.record_batch([pa.array(shard), part["node"].take(rows), part["vector"].take(rows)],
                                      ["shard", "node", "vector"])

    dealt = saved(vectors.select("node", "vector").mapInArrow(assign, "shard long, node long, vector binary"), "shards")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups(batches, 1):
            nodes = np.array([r[1] for r in rows])
            edges = nodes[pruned_graph(units([r[2] for r in rows]))]
            yield pa.record_batch([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["node", "near"])

    lists = (in_groups(dealt, "shard").mapInArrow(build, "node long, near long")
             .groupBy("node").agg(F.collect_set("near").alias("near")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups(batches, 1):
            rows.sort(key=lambda r: r[1])
            nodes, vectors = np.array([r[1] for r in rows]), units([r[2] for r in rows])
            place = {int(node): i for i, node in enumerate(nodes)}
            edges = np.array([(i, place[x]) for i, r in enumerate(rows) for x in r[3] or () if x in place], np.int64).reshape(-1, 2)
            for one, other in near_rows(vectors, edges, least):
                one, other = nodes[one[one != other]], nodes[other[one != other]]
                yield pa.record_batch([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])

    # The united lists join edges that different shards found between the same rows.
    return (in_groups(dealt.join(lists, "node", "left").select("shard", "node", "vector", "near"), "shard")
            .mapInArrow(search, "a long, b long").distinct())


def exact_links(vectors: DataFrame, asked: DataFrame, least: float) -> DataFrame:
    """Pairs (asked, node) of different nodes whose cosine is ``least`` or more; ``asked`` is some thousand vectors at most."""
    sample = asked.select("node", "vector").toArrow()
    shared = vectors.sparkSession.sparkContext.broadcast(
        (sample["node"].to_numpy(), units(sample["vector"].to_pylist()) if len(sample) else None))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, rows = shared.value
        for batch in batches if len(nodes) else ():
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                own = part["node"].to_numpy()
                i, j = np.nonzero(units(part["vector"].to_pylist()) @ rows.T >= least)
                i, j = i[own[i] != nodes[j]], j[own[i] != nodes[j]]
                yield pa.record_batch([pa.array(nodes[j]), pa.array(own[i])], ["asked", "node"])

    return vectors.select("node", "vector").mapInArrow(compare, "asked long, node long")


def audit(vectors: DataFrame, pairs: DataFrame, least: float, queries: int) -> float:
    """Mean share of its true links that ``pairs`` holds for a node, over those of a hashed sample that have links.

    Every node counts alike, so a large group does not hide what small ones lose.
    """
    sample = vectors.orderBy(F.xxhash64("node", F.lit(1))).limit(queries)
    true = exact_links(vectors, sample, least).select("asked", F.least("asked", "node").alias("a"), F.greatest("asked", "node").alias("b"))
    found = true.join(pairs.withColumn("found", F.lit(1)), ["a", "b"], "left").groupBy("asked").agg(
        (F.count("found") / F.count("*")).alias("share"))
    share = found.agg(F.avg("share")).head()[0]
    return 1.0 if share is None else share


def all_pairs(vectors: DataFrame, least: float, block: int = 4000) -> DataFrame:
    """The pairs of ``link_pairs`` by comparing every node with every other, a block of about ``block`` nodes at a time."""
    blocks = -(-vectors.count() // block)
    of = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(blocks))
    found = [saved(exact_links(vectors, vectors.where(of == i), least).where("asked < node").toDF("a", "b"), "exact-pairs")
             for i in range(blocks)]
    return reduce(DataFrame.union, found)


def near_vectors(embeddings: DataFrame, least: float = 0.9, overlap: int = 4, shard_rows: int = 800,
                 most_shards: int = 16_384, recall: float = 0.995, queries: int = 1000,
                 most_overlap: int = 64) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more.

    Equal vectors are one node.  Nodes go to the shards of their ``overlap``
    closest centres.  Every shard builds a pruned graph, and the lists of its
    nodes are united over shards.  Each node then searches the graph of its
    shards.  Cosines are computed in double precision, so no link is false.
    An audit compares ``queries`` nodes with all vectors; while they keep less
    than ``recall`` of their links on average, the search is repeated with twice
    the overlap.  Where ``most_overlap`` is not enough either, every vector is
    compared with every other: time then grows with the square of the table,
    but no link is missing.

    ``embeddings`` has vec_id and embedding (an array of floats); other columns
    are dropped.  Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, as do vectors whose length is not the most
    frequent one.  Repeated rows count as further vectors.  Returns vec_id,
    n_links (other vectors linked), component_id (smallest vec_id that links
    lead to) and kept.
    """
    values = F.col("embedding").cast("array<double>")
    sound = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        values, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), F.when(F.coalesce(sound, F.lit(False)), values).alias("values"))
    usual = rows.where("values is not null").groupBy(F.size("values").alias("n")).count().orderBy(F.desc("count"), "n").head()
    rows = rows.withColumn("values", F.when(F.size("values") == (usual["n"] if usual else 0), F.col("values")))

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [None if v is None else (np.array(v) + 0.0).tobytes() for v in batch["values"].to_pylist()]
            yield pa.record_batch([batch["vec_id"], pa.array(data, pa.binary())], ["vec_id", "vector"])

    rows = saved(rows.mapInArrow(to_bytes, "vec_id long, vector binary"), "vectors")
    nodes = saved(rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")
    if usual:
        pairs = saved(link_pairs(nodes, least, overlap, shard_rows, most_shards), "pairs")
        while audit(nodes, pairs, least, queries) < recall:
            if overlap >= most_overlap:
                pairs = all_pairs(nodes, least)
                break
            overlap *= 2
            pairs = saved(link_pairs(nodes, least, overlap, shard_rows, most_shards), "pairs")
    else:
        pairs = embeddings.sparkSession.createDataFrame([], "a long, b long")
    copies = nodes.select(F.col("node").alias("b"), "copies")
    linked = (pairs.union(pairs.select("b", "a")).toDF("a", "b").join(copies, "b")
              .groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("linked")))
    found = (nodes.join(linked, "node", "left").join(connected(pairs).withColumnRenamed("id", "node"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("smallest"))
    found = found.join(smallest, "component").select(
        "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "smallest")
    return (rows.join(found, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
