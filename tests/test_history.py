"""Type 2 histories: intervals per key never overlap and the open one is unique."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from currant.plans import history
from currant.sources.intake import read_intake
from tests.intake import frame, js, ts


@pytest.fixture(scope="module")
def plan_fetches(spark, sf001):
    return read_intake(spark, sf001, "plan_fetches")


def _check_intervals(df, key):
    w = Window.partitionBy(key).orderBy("valid_from")
    checked = df.withColumn("_next", F.lead("valid_from").over(w))
    assert checked.where(~F.col("valid_to").eqNullSafe(F.col("_next"))).count() == 0
    assert df.groupBy(key).agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0


def test_plan_version_history_intervals(plan_fetches):
    _check_intervals(history.plan_version_history(plan_fetches), "id")


def test_plan_version_history_a_b_a_gives_three(spark):
    # Made-up payloads A, B and A again (keys reordered).
    rows = [{"fetch_ts": ts(f"2024-0{m}-01 04:00:00"), "received_ts": ts(f"2024-0{m}-01 04:00:00"),
             "page": 1, "position": 0, "id": 5, "academic_plan_in_field_of_study": None, "wp_in_academic_plan": p}
            for m, p in [(1, '[{"a": 1, "b": 2}]'), (2, "[]"), (3, '[{"b": 2, "a": 1}]'), (4, '[{"b":2,"a":1}]')]]
    got = history.plan_version_history(frame(spark, "plan_fetches", rows)).orderBy("valid_from").collect()
    assert [(r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in got] == [
        (1, 2, False), (2, 3, False), (3, None, True)]


def test_wp_status_history_and_transitions_agree(plan_fetches):
    h = history.wp_status_history(plan_fetches)
    _check_intervals(h, "wp_id")
    moves = history.status_transitions(plan_fetches).agg(F.sum("transitions")).first()[0] or 0
    closed = h.where(~F.col("is_current")).count()
    assert moves == closed


def test_editor_history_intervals(spark, sf001):
    _check_intervals(history.editor_history(read_intake(spark, sf001, "unit_fetches")), "editor_id")


def test_editor_history_takes_smallest_tuple_of_a_run(spark):
    def unit(t, email):
        return {"fetch_ts": ts(t), "fak_id": 1, "fak_title": "U", "position": 0, "wp_list": js(
            {"id": 9, "editors": [{"id": 3, "username": "x", "first_name": "A", "last_name": "B",
                                   "email": email, "isu_number": "123456"}]})}
    # Made-up editor rows: two emails on the first run, then one.
    rows = [unit("2024-01-01 05:00:00", "b@x"), unit("2024-01-01 05:00:01", None),
            unit("2024-02-01 05:00:00", "b@x"), unit("2024-03-01 05:00:00", "b@x")]
    got = history.editor_history(frame(spark, "unit_fetches", rows)).orderBy("valid_from").collect()
    assert [(r.email, str(r.valid_from), r.valid_to and str(r.valid_to)) for r in got] == [
        (None, "2024-01-01", "2024-02-01"), ("b@x", "2024-02-01", None)]


def _program_set(text):
    import json
    import re
    if text is None:
        return set()
    ids = set()
    for e in json.loads(text):
        v = e.get("id") if isinstance(e, dict) else None
        if v is not None and not isinstance(v, bool) and re.fullmatch(r"-?[0-9]+", str(v)):
            ids.add(int(v))
    return ids


def test_plan_changes_match_brute_force(spark, plan_fetches):
    from currant.plans.staging import valid_plan_records
    recs = valid_plan_records(plan_fetches).collect()
    latest = {}
    for r in recs:
        k = (r.id, r.fetch_ts.date())
        if k not in latest or (r.fetch_ts, r.page, r.position) > latest[k][0]:
            latest[k] = ((r.fetch_ts, r.page, r.position), _program_set(r.wp_in_academic_plan))
    expected = set()
    by_plan = {}
    for (pid, day), (_, ids) in latest.items():
        by_plan.setdefault(pid, []).append((day, ids))
    for pid, seq in by_plan.items():
        seq.sort()
        for (_, prev), (day, cur) in zip(seq, seq[1:]):
            expected |= {(pid, day, w, "added") for w in cur - prev}
            expected |= {(pid, day, w, "removed") for w in prev - cur}
    got = {tuple(r) for r in history.plan_program_changes(plan_fetches).collect()}
    assert got == expected


def test_markup_history_intervals(spark, sf001):
    _check_intervals(history.markup_history(read_intake(spark, sf001, "markup_responses")), "wp_id")


def test_plan_detail_drift_reports_corrections(spark):
    from currant.plans import audits, staging
    t1, t2 = ts("2024-01-01 04:10:00"), ts("2024-02-01 04:10:00")
    # Made-up plan-detail responses: plan 8001's workload is corrected, 8002 repeats unchanged.
    body = lambda pid, lab: js({"id": pid, "ap_isu_id": pid * 10, "on_check": "in_work", "laboriousness": lab,
                                "academic_plan_in_field_of_study": [{"year": 2023, "qualification": "master"}]})
    responses = frame(spark, "plan_detail_responses", [
        {"fetch_ts": t1, "request_id": 8001, "status_code": 200, "body": body(8001, 118)},
        {"fetch_ts": t2, "request_id": 8001, "status_code": 200, "body": body(8001, "120")},
        {"fetch_ts": t1, "request_id": 8002, "status_code": 200, "body": body(8002, 240)},
        {"fetch_ts": t2, "request_id": 8002, "status_code": 200, "body": body(8002, "240")},
    ])
    versions = spark.createDataFrame([(8001,), (8002,)], "id bigint")
    details = staging.load_plan_details(responses, versions).rows
    got = [(r.id, r.stored_laboriousness, r.latest_laboriousness, r.fields_changed)
           for r in audits.plan_detail_drift(responses, details).collect()]
    assert got == [(8001, 118, 120, False)]
