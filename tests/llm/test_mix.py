"""Source mixing against a plain apportionment and filling of limits."""

import heapq

import pytest
from pyspark.sql import functions as F

from cellstream.llm.source_mix import apportion, mix, mixed_documents, word_count

SCHEMA = "doc_id long, text string, source string, target string"


def documents(spark):
    rows = [(i, "w " * (i % 40), "abc"[i % 7 % 3], "x") for i in range(400)]
    return spark.createDataFrame([*rows, (5, "w " * 5, None, None), (None, "one two", None, None), (6, None, "a", None),
                                  (7, "", "empty", None), *[(8, "again and again", "a", "x")] * 5], SCHEMA)


def plain_targets(sizes, weights, share, most):
    """Share by weight; whoever is above its limit gets the limit, and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_targets_are_met_and_no_document_is_taken_too_often(spark):
    sizes = documents(spark).select("doc_id", "source", word_count().alias("size"))
    found = mix(sizes, shards=16).toPandas()
    by_source = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    known = plain_targets({None if s != s else s: n for s, n in by_source["size"].items()}, (3, 1, 2), 1.5, 2)
    for source, row in by_source.iterrows():
        assert row["target"] == pytest.approx(known[None if source != source else source])
        assert abs(row["taken"] - row["target"]) <= 16
    assert len(found) == sizes.count() and (found["taken"] <= 2 * found["size"]).all()
    order = ["doc_id", "source", "size", "taken"]
    again = mix(sizes.repartition(5), shards=16).toPandas()
    assert found[order].sort_values(order).values.tolist().__repr__() == again[order].sort_values(order).values.tolist().__repr__()


def test_copies_of_one_row_have_places_of_their_own(spark):
    rows = [*[(7, "a", 30)] * 500, *[(i, "b", 25) for i in range(100, 600)]]
    found = mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), shards=4).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("taken").alias("most")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 4 and r["most"] <= 60 for r in found)


def test_a_small_source_stays_in_a_large_corpus(spark):
    sizes = spark.range(2000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'a', 'c') AS source", "5000000L AS size")
    small = spark.createDataFrame([(5000, "b", 700), (5001, "b", 1), (5002, "d", 1)], sizes.schema)
    found = mix(sizes.union(small), shards=16).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    taken = {r["source"]: (r["taken"], r["target"]) for r in found.collect()}
    assert taken["b"] == (1402, 1402) and taken["d"] == (2, 2)
    assert all(abs(n - target) <= 16 for n, target in taken.values())


def test_taken_parts_hold_the_words_taken(spark):
    docs = documents(spark)
    mixed = mixed_documents(docs, shards=16)
    taken = mix(docs.select("doc_id", "source", word_count().alias("size")), shards=16).agg(F.sum("taken")).head()[0]
    assert mixed.columns == docs.columns and mixed.select(F.sum(word_count())).head()[0] == taken
    assert mixed_documents(docs.limit(0)).count() == 0
    assert mixed_documents(docs.where("text is null")).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    weights = [50, 30, 30, 11, 3, 1, 0]
    parts = spark.createDataFrame([("g", i, float(w), 37) for i, w in enumerate(weights)], "g string, i int, w double, n long")
    found = {r["i"]: r["quota"] for r in apportion(parts, "g", "i", "w", "n").collect()}
    seats, heap = [0] * len(weights), [(-w, i) for i, w in enumerate(weights)]
    for _ in range(37):
        _, i = heapq.heappop(heap)
        seats[i] += 1
        heapq.heappush(heap, (-weights[i] / (2 * seats[i] + 1), i))
    assert found == dict(enumerate(seats))
