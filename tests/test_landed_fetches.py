"""Fetched responses land once: per request, per run, and after a stop."""

import datetime as dt

from pyspark.sql import functions as F

from currant.plans.detail_fetch import fetch_plan_details
from currant.plans.page_fetch import fetch_assessment_pages
from currant.sources.fetch import fetch_landed
from currant.sources.store import Warehouse
from tests.intake import frame, js, ts


def test_two_actions_and_a_rerun_call_once_per_request(spark, tmp_path):
    calls = str(tmp_path / "calls")
    requests = spark.createDataFrame([(str(i), f"/p/{i}") for i in range(9)], "request_key string, path string")

    def transport(path):
        with open(calls, "a") as log:
            log.write(path + "\n")
        return 200, "{}"

    for _ in range(2):
        got = fetch_landed(requests, transport, Warehouse(spark, str(tmp_path / "w")), "responses", "monday")
        assert got.count() == len(got.collect()) == 9
    with open(calls) as log:
        assert sorted(log.read().split()) == [f"/p/{i}" for i in range(9)]


def _response(day, plan, status=200, body=None, hour=4):
    return {"fetch_ts": ts(f"2024-01-0{day} 0{hour}:00:00"), "request_id": plan, "status_code": status, "body": body}


def test_plans_are_asked_for_until_answered(spark, tmp_path):
    # Made-up responses: an error, a broken body and another plan's body aren't answers.
    rows = [_response(1, 8001, 500), _response(2, 8001, body='{"id": "8001"}'), _response(3, 8001, body='{"id": 8001}'),
            _response(1, 8002, body='{"id": 8002} x'), _response(2, 8002, body='{"id": 8003}'), _response(3, 8002, body='{"id": 8002}'),
            _response(1, 8003, body='{"id": 8003}', hour=5), _response(1, 8003, 404), _response(1, 8003, 404), _response(2, 8003, body='{"id": 8003}'),
            _response(1, 9000, body='{"id": 9000}'), _response(1, None)]
    responses = frame(spark, "plan_detail_responses", rows)
    plans = spark.createDataFrame([(8001,), (8002,), (8003,), (8004,)], "id long")
    expected = [(1, 8001, 500), (1, 8002, 200), (1, 8003, 404), (2, 8001, 200), (2, 8002, 200), (2, 8003, 200), (3, 8002, 200)]
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    stopped = responses.where(F.col("fetch_ts") < F.lit(dt.datetime(2024, 1, 2)))
    assert fetch_plan_details(plans, stopped, warehouse).count() == 3
    for _ in range(2):
        got = fetch_plan_details(plans, responses, warehouse).collect()
        assert sorted((r.run_date.day, r.request_id, r.status_code) for r in got) == expected
    assert {r.path for r in got if r.request_id == 8002} == {"/api/academicplan/detail/8002?format=json"}


def test_no_responses_land_nothing(spark, tmp_path):
    plans = spark.createDataFrame([(8001,)], "id long")
    got = fetch_plan_details(plans, frame(spark, "plan_detail_responses", []), Warehouse(spark, str(tmp_path / "w")))
    assert got.columns == ["run_date", "request_id", "path", "status_code", "body"] and got.count() == 0


def _pages(spark, pages):
    """Assessment pages from (day, page, body), made up for the tests."""
    return frame(spark, "assessment_pages", [{"fetch_ts": ts(f"2024-01-{d:02} 04:00:00"), "page": p, "body": b if b is None or isinstance(b, str) else js(b)} for d, p, b in pages])


def test_pages_are_requested_until_the_last(spark, tmp_path):
    more, last = {"count": 5, "next": "x"}, {"count": 5, "next": None}
    runs = {
        1: ([{"count": "21", "next": None}, more, last, more], 3),  # 21 records need three pages, whatever the first two say
        2: ([{"count": 20, "next": "x"}, last, more, more, last, more], 5),  # beyond them, on to the last
        3: ([more, more, "[truncated", more], 5),  # a broken page isn't the last one; page 5 isn't answered
        4: (["{", last], 2), 5: ([last], 1), 6: ([{"count": 30, "next": "x"}], 4), 7: ([None, {"next": None}], 2), 8: ([{"count": -50}], 1)}
    landed = [(day, page + 1, body) for day, (bodies, _) in runs.items() for page, body in enumerate(bodies)]
    landed += [(9, 2, last), (10, 1, more), (10, 3, last)]  # a first page without an answer, and a gap
    expected = {day: n for day, (_, n) in runs.items()} | {9: 1, 10: 2}
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    fetch_assessment_pages(_pages(spark, [r for r in landed if r[0] < 4]), warehouse)
    for _ in range(2):
        got = fetch_assessment_pages(_pages(spark, landed + landed[:3]), warehouse).collect()
        assert sorted((r.run_date.day, r.page) for r in got) == [(day, p + 1) for day, n in sorted(expected.items()) for p in range(n)]
    assert {r.page: (r.path, r.body is None) for r in got if r.run_date.day == 6} == {p: (f"/api/tools/?page={p}", p > 1) for p in range(1, 5)}
    assert fetch_assessment_pages(_pages(spark, []), Warehouse(spark, str(tmp_path / "e"))).count() == 0
