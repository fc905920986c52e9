"""Generic operators: closure, trends, buckets, nested arrays, store and merges."""

import datetime as dt
import random
import tempfile
from collections import deque
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from currant.functions.timebuckets import bucket_label
from currant.operators.graph import transitive_closure
from currant.operators.merge import JobFailed, conflicting_keys, fail_if_any, upsert_last
from currant.operators.nested import zip_explode
from currant.operators.trends import cumulative_share, running_counts
from currant.session import checkpoint_root
from currant.sources.store import Warehouse


def bfs_closure(edges):
    out = {}
    nodes = {a for a, _ in edges}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    for s in nodes:
        seen = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for v, d in seen.items():
            if v != s:
                out[(s, v)] = d
    return out


def test_closure_with_cycles_matches_bfs(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5), (4, 6), (6, 4), (7, 8)]
    df = spark.createDataFrame([e for e in edges if e[0] != e[1]], "src long, dst long")
    got = {(r.src, r.dst): r.steps for r in transitive_closure(df).collect()}
    assert got == bfs_closure([e for e in edges if e[0] != e[1]])


def test_closure_of_a_long_chain_and_of_no_edges(spark):
    edges = [(f"n{i}", f"n{i + 1}") for i in range(10)]
    got = {(r.src, r.dst): r.steps for r in transitive_closure(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == bfs_closure(edges)
    assert transitive_closure(spark.createDataFrame([], "src long, dst long")).count() == 0
    assert transitive_closure(spark.createDataFrame(edges, "src string, dst string"), max_rounds=2).count() == 10 + 9


def test_closure_writes_little_for_many_pairs(spark):
    draw = random.Random(3)
    edges = [(i, draw.randrange(1200)) for i in range(1200) for _ in range(5)]
    edges = [(a, b) for a, b in edges if a != b]
    root = Path(checkpoint_root(spark))
    size = lambda: sum(p.stat().st_size for p in root.rglob("*") if p.is_file())
    before = size()
    closure = transitive_closure(spark.createDataFrame(edges, "src long, dst long"))
    written = size() - before
    expected = bfs_closure(edges)
    assert {(r.src, r.dst): r.steps for r in closure.toPandas().itertuples()} == expected
    assert written < 4 * len(expected)


def test_prerequisite_closure_matches_bfs(spark, sf001):
    from currant import jobs
    from currant.plans.insights import requirement_edges
    layers = jobs.Layers(spark, sf001)
    edges = [(r.src, r.dst) for r in requirement_edges(layers.markup).collect()]
    got = {(r.wp_id, r.required_wp_id): r.steps for r in jobs.prerequisite_closure(spark, sf001).collect()}
    assert got == bfs_closure(edges)


def test_iso_week_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 3, 12),), (dt.datetime(2024, 12, 30, 1),), (None,)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(bucket_label(F.col("ts"), "Неделя")).collect()]
    assert got == ["2020-53", "2025-01", None]
    got = [r[0] for r in df.select(bucket_label(F.col("ts"), "minute")).collect()]
    assert got == ["2021-01-03 12:00", "2024-12-30 01:00", None]


def test_cumulative_share_handles_ties_nulls_and_unknown_grain(spark):
    rows = [(dt.datetime(2024, 1, 1, 10), True), (dt.datetime(2024, 1, 1, 10), False),
            (dt.datetime(2024, 1, 2, 9), True), (None, False)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, ok boolean")
    got = [tuple(r) for r in cumulative_share(df, "ts", F.col("ok"), "day").collect()]
    assert got == [("2024-01-01", 2, 1, 0.5), ("2024-01-02", 3, 2, 2 / 3), (None, 4, 2, 0.5)]
    assert [tuple(r) for r in cumulative_share(df, "ts", F.col("ok"), "fortnight").collect()] == [(None, 4, 2, 0.5)]
    assert cumulative_share(df.limit(0), "ts", F.col("ok"), "day").count() == 0


def test_running_counts_match_row_window(spark):
    rows = [(dt.datetime(2024, 1, d, h), (d + h) % 3 == 0) for d in (1, 2, 5) for h in (1, 1, 7, 23)] + [(None, True)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, ok boolean")
    got = sorted((r.ts or dt.datetime.max, r.running_total, r.running_matched)
                 for r in running_counts(df, "ts", F.col("ok")).collect())
    expected = []
    for t, _ in rows:
        key = t or dt.datetime.max
        peers = [o for o in rows if (o[0] or dt.datetime.max) <= key]
        expected.append((key, len(peers), sum(1 for o in peers if o[1])))
    assert got == sorted(expected)


def test_zip_explode_pads_shorter_and_null_arrays(spark):
    df = spark.createDataFrame([(1, [1, 2, 3], ["a"]), (2, None, ["b", "c"]), (3, None, None)],
                               "k int, a array<int>, b array<string>")
    got = sorted(tuple(r) for r in zip_explode(df, "a", "b", keep=["k"]).collect())
    assert got == [(1, 1, "a"), (1, 2, None), (1, 3, None), (2, None, "b"), (2, None, "c")]


def test_upsert_last_is_order_independent(spark):
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id int, v string, t int")
    second = spark.createDataFrame([(1, "c", 2), (3, "d", 2)], "id int, v string, t int")
    forward = upsert_last(upsert_last(None, first, ["id"], ["t"]), second, ["id"], ["t"])
    backward = upsert_last(upsert_last(None, second, ["id"], ["t"]), first, ["id"], ["t"])
    assert sorted(map(tuple, forward.collect())) == sorted(map(tuple, backward.collect())) == [
        (1, "c", 2), (2, "b", 1), (3, "d", 2)]


def test_conflicts_fail_and_null_keys_never_collide(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x"), (None, "y"), (2, "z")], "id int, v string")
    with pytest.raises(JobFailed, match="id 1"):
        fail_if_any(conflicting_keys(df, ["id"]), "conflict", "id")


def test_store_replace_is_atomic_and_append_adds_parts(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="currant-store-"))
    a = spark.createDataFrame([(1,)], "x int")
    wh.replace("t", a)
    wh.append("t", spark.createDataFrame([(2,)], "x int"))
    assert sorted(r.x for r in wh.read("t").collect()) == [1, 2]
    wh.replace("t", wh.read("t").where("x > 1"))
    assert [r.x for r in wh.read("t").collect()] == [2]
    assert wh.read("missing", a.schema).count() == 0


def test_store_ignores_interrupted_writes(spark):
    import os
    root = tempfile.mkdtemp(prefix="currant-store-")
    wh = Warehouse(spark, root)
    wh.replace("t", spark.createDataFrame([(1,)], "x int"))
    wh.append("t", spark.createDataFrame([(2,)], "x int"))
    # An append and a replacement that stopped before committing: files without _SUCCESS.
    for broken in (f"{root}/t/v=1/part=2", f"{root}/t/v=2/part=0"):
        os.makedirs(broken)
        spark.createDataFrame([(9,)], "x int").toPandas().to_parquet(f"{broken}/part-0.parquet")
    assert sorted(r.x for r in wh.read("t").collect()) == [1, 2]
