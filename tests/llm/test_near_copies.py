"""Near copies of texts and vectors against comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from cellstream.llm import near_text, vector_graph
from cellstream.llm.near_text import near_copies, one_per_group, shingles
from cellstream.llm.shared import connected
from cellstream.llm.vector_graph import link_pairs, near_vectors


def groups_of(n, linked):
    """Smallest number that each of ``n`` items reaches over pairs for which ``linked`` is true."""
    smallest = list(range(n))
    for _ in range(n):
        new = [min([smallest[i], *[smallest[j] for j in range(n) if linked(i, j)]]) for i in range(n)]
        if new == smallest:
            break
        smallest = new
    return smallest


def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    found = []
    for size in (5, 30, 60, 200):
        base = rng.choices(words, k=size)
        for edits in range(12):
            copy = list(base)
            for _ in range(edits % 4):
                copy[rng.randrange(size)] = rng.choice(words)
            found.append(" ".join(copy))
    return [*found, "", None, "!!", "one", "One", "one", found[0], " ".join(rng.choices(words, k=3000))]


def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK_TEXTS", 5)  # several blocks per group
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int")
    sets = [set(shingles(t or "", 5).tolist()) for _, t in rows]
    linked = lambda i, j: i != j and len(sets[i] & sets[j]) >= 0.8 * max(1, len(sets[i] | sets[j]))
    found = {r["doc_id"]: (r["n_links"], r["group_id"]) for r in near_copies(docs).collect()}
    n = len(rows)
    smallest = groups_of(n, linked)
    assert found == {i: (sum(linked(i, j) for j in range(n)), smallest[i]) for i in range(n)}
    kept = one_per_group(docs.union(docs.where("doc_id in (0, 48)")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*set(smallest), 48])
    assert near_copies(docs.limit(0)).count() == 0 and one_per_group(docs.limit(0)).count() == 0


def test_vectors_are_linked_at_the_threshold_only(spark):
    rng = np.random.default_rng(2)
    base = np.repeat(rng.normal(size=(60, 16)), 10, 0)
    vectors = (base + rng.normal(size=base.shape) * np.tile(np.linspace(0, 0.6, 10), 60)[:, None]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], vectors[0], [3 * x for x in vectors[10]]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table, shard_rows=150).collect()}
    sound = [v if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v) else [0.0] * 16 for _, v, _ in rows]
    unit = np.array(sound) / np.maximum(np.linalg.norm(sound, axis=1, keepdims=True), 1e-9)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    smallest = groups_of(len(rows), lambda i, j: near[i, j])
    right = sum(found[i] == (near[i].sum(), smallest[i]) for i in range(len(rows)))
    assert right >= 0.98 * len(rows) and all(found[i][0] <= near[i].sum() for i in range(len(rows)))
    assert near_vectors(table.limit(0)).count() == 0


def test_groups_larger_than_a_neighbour_list_keep_their_links(spark):
    rng = np.random.default_rng(3)
    sizes = [40, 40, 45, 60, 300]
    vectors = np.repeat(np.eye(16)[:len(sizes)], sizes, 0) + rng.normal(size=(sum(sizes), 16)) * 0.02
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    nodes = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(vectors)], "node long, vector binary")
    assert link_pairs(nodes, 0.9, 4, 800, 16).count() == sum(n * (n - 1) // 2 for n in sizes)
    found = near_vectors(table).groupBy("component_id", "n_links").count().collect()
    assert sorted(tuple(r) for r in found) == [(sum(sizes[:i]), n - 1, n) for i, n in enumerate(sizes)]


def test_links_that_the_search_misses_are_found_by_comparing_all(spark, monkeypatch):
    # One large group and twenty pairs; the search is made to lose the links of the pairs.
    rng = np.random.default_rng(4)
    centres = np.eye(32)[[0] * 200 + [i for i in range(1, 21) for _ in range(2)]]
    vectors = (centres + rng.normal(size=centres.shape) * 0.02).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")

    def losing(nodes, *options):
        large = nodes.where(F.col("first_id") < 200).select("node")
        return link_pairs(nodes, *options).join(large.toDF("a"), "a", "left_semi")

    monkeypatch.setattr(vector_graph, "link_pairs", losing)
    found = near_vectors(table, most_overlap=4).groupBy("n_links").count().collect()
    assert sorted(tuple(r) for r in found) == [(1, 40), (199, 200)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected(spark.createDataFrame(links, "a long, b long")).groupBy("component").agg(F.count("*").alias("n"))
    assert {tuple(r) for r in found.collect()} == {(0, 41), (100, 30)}
