"""Cell-table resolution against hand-worked cases and a dictionary model."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellstream.operators import cells
from cellstream.schemas import CHANGES

ONE_FAMILY = [("f", 10, "none")]

# seq, op, row_key, qualifier, version, value; all in one family.
HISTORY = [
    (1, "put", "r1", "a", 10, "v1"),
    (2, "put", "r1", "a", 20, "v2"),
    (3, "put", "r1", "a", 20, "v3"),
    (4, "put", "r1", "a", 5, "old"),
    (5, "put", "r2", "a", 10, "x"),
    (6, "delete", "r2", None, 15, None),
    (7, "put", "r2", "b", 15, "tie"),
    (8, "put", "r2", "c", 16, "back"),
]


def changes_df(spark, rows, family="f"):
    data = [(rk, family, q, v, val, op, seq) for seq, op, rk, q, v, val in rows]
    return spark.createDataFrame(data, CHANGES)


def declared(spark, max_versions=10):
    return spark.createDataFrame([("f", max_versions, "none")], "family string, max_versions int, compression string")


def visible(spark, rows, limit):
    ch = cells.keep_declared(changes_df(spark, rows), declared(spark))
    out = cells.visible_versions(ch, limit).collect()
    return sorted(((r.row_key, r.qualifier, r.version, r.value) for r in out), key=str)


def test_versions_and_deletes_limit_1(spark):
    assert visible(spark, HISTORY, 1) == [("r1", "a", 20, "v3"), ("r2", "c", 16, "back")]


def test_versions_and_deletes_limit_2(spark):
    assert visible(spark, HISTORY, 2) == [("r1", "a", 10, "v1"), ("r1", "a", 20, "v3"), ("r2", "c", 16, "back")]


def test_newest_matches_limit_1(spark):
    ch = cells.keep_declared(changes_df(spark, HISTORY + HISTORY[:3]), declared(spark))
    got = sorted((r.row_key, r.qualifier, r.version, r.value) for r in cells.newest_cells(ch).collect())
    assert got == visible(spark, HISTORY, 1)


def test_family_limit_caps_request(spark):
    ch = cells.keep_declared(changes_df(spark, HISTORY), declared(spark, max_versions=1))
    got = cells.visible_versions(ch, 5).collect()
    assert sorted((r.row_key, r.version) for r in got) == [("r1", 20), ("r2", 16)]


def test_undeclared_family_is_ignored(spark):
    rows = changes_df(spark, HISTORY).unionByName(changes_df(spark, HISTORY, family="zz"))
    ch = cells.keep_declared(rows, declared(spark))
    assert {r.family for r in cells.newest_cells(ch).collect()} == {"f"}
    assert cells.undeclared(rows, declared(spark)).count() == len(HISTORY)


def test_declared_families_replay(spark):
    import datetime as dt

    def t(day):
        return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)

    fc = spark.createDataFrame([
        ("t", "a", "create", 1, "none", t(1)), ("t", "b", "create", 1, "none", t(1)),
        ("t", "c", "add", 1, "none", t(2)), ("t", "a", "alter", 3, "gz", t(3)),
        ("t", "b", "drop", None, None, t(4)),
        ("t", "d", "create", 2, "none", t(5)), ("t", "c", "alter", 4, "none", t(6)),
        ("u", "x", "add", 1, "none", t(2)),
    ], "table_name string, family string, action string, max_versions int, compression string, changed_at timestamp")
    got = sorted(tuple(r) for r in cells.declared_families(fc).collect())
    # The create at day 5 replaces the table: only d and the later-altered c remain.
    assert got == [("t", "c", 4, "none"), ("t", "d", 2, "none")]


def model(rows, limit):
    """Dictionary model: for each cell, visible versions newest first."""
    row_del, cell_del, puts = {}, {}, {}
    for seq, op, rk, q, v, val in rows:
        if op == "delete" and q is None:
            row_del[rk] = max(row_del.get(rk, -1), v)
        elif op == "delete":
            cell_del[(rk, q)] = max(cell_del.get((rk, q), -1), v)
        else:
            cur = puts.setdefault((rk, q), {})
            if v not in cur or cur[v][0] < seq:
                cur[v] = (seq, val)
    out = []
    for (rk, q), versions in puts.items():
        hide = max(row_del.get(rk, -1), cell_del.get((rk, q), -1))
        shown = sorted((v for v in versions if v > hide), reverse=True)[:limit]
        out += [(rk, q, v, versions[v][1]) for v in shown]
    return sorted(out, key=str)


change = st.tuples(st.sampled_from(["put", "put", "put", "delete"]), st.sampled_from(["r1", "r2", "R1"]),
                   st.sampled_from(["a", "b", None]), st.integers(0, 6), st.sampled_from(["x", "y", "z"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=25), st.integers(1, 3))
def test_resolution_matches_dictionary_model(spark, ops, limit):
    rows = []
    for seq, (op, rk, q, v, val) in enumerate(ops, start=1):
        rows.append((seq, op, rk, q, v, None if op == "delete" else val))
    assert visible(spark, rows, limit) == model(rows, limit)
