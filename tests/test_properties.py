"""Property tests over random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from currant.operators.history import scd2
from currant.operators.merge import upsert_last
from currant.operators.trends import cumulative_share

def _none_safe(row):
    return tuple((x is None, str(x)) for x in row)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

observations = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 20), st.sampled_from(["a", "b", None])),
    min_size=1, max_size=25, unique_by=lambda o: (o[0], o[1]))


@SETTINGS
@given(observations)
def test_scd2_matches_sequential_collapse(spark, obs):
    df = spark.createDataFrame(obs, "k int, t int, v string")
    got = sorted(((r.k, r.v, r.valid_from, r.valid_to, r.is_current)
                  for r in scd2(df, ["k"], ["t"], ["v"], "t").collect()), key=_none_safe)
    expected = []
    for k in sorted({o[0] for o in obs}):
        seq = sorted((t, v) for kk, t, v in obs if kk == k)
        starts = [seq[0]] + [seq[i] for i in range(1, len(seq)) if seq[i][1] != seq[i - 1][1]]
        for i, (t, v) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            expected.append((k, v, t, nxt, nxt is None))
    assert got == sorted(expected, key=_none_safe)


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 72)), st.booleans()), max_size=30)


@SETTINGS
@given(rows)
def test_bucket_trend_matches_row_definition(spark, data):
    base = dt.datetime(2024, 1, 1)
    ts = [(None if h is None else base + dt.timedelta(hours=h), ok) for h, ok in data]
    df = spark.createDataFrame(ts, "ts timestamp_ntz, ok boolean")
    got = {r.time_interval: (r.total, r.matched) for r in cumulative_share(df, "ts", F.col("ok"), "day").collect()}
    labels = {None if t is None else t.strftime("%Y-%m-%d") for t, _ in ts}
    expected = {}
    for lab in labels:
        if lab is None:
            inside = ts
        else:
            last = max(t for t, _ in ts if t is not None and t.strftime("%Y-%m-%d") == lab)
            inside = [(t, ok) for t, ok in ts if t is not None and t <= last]
        expected[lab] = (len(inside), sum(1 for _, ok in inside if ok))
    assert got == expected


batches = st.lists(st.lists(st.tuples(st.integers(1, 5), st.text("xyz", max_size=2), st.integers(0, 50)),
                            max_size=6), min_size=1, max_size=4)


@SETTINGS
@given(batches, st.randoms())
def test_upsert_order_and_split_do_not_matter(spark, parts, rnd):
    schema = "id int, v string, t int"
    all_rows = [r for p in parts for r in p]
    if not all_rows:
        return
    whole = upsert_last(None, spark.createDataFrame(all_rows, schema), ["id"], ["t", "v"])
    order = list(parts)
    rnd.shuffle(order)
    stored = None
    for p in order:
        if p:
            stored = upsert_last(stored, spark.createDataFrame(p, schema), ["id"], ["t", "v"])
            stored = spark.createDataFrame(stored.collect(), stored.schema)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, whole.collect()))


def test_plan_versions_do_not_depend_on_partitioning(spark, sf001):
    from currant.plans import staging
    from currant.sources.intake import read_intake
    from tests.rows import spark_rows
    pf = read_intake(spark, sf001, "plan_fetches")
    one = staging.plan_versions(pf.coalesce(1))
    many = staging.plan_versions(pf.repartition(13, "received_ts"))
    assert spark_rows(one) == spark_rows(many)
