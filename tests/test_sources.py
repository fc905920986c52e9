"""Response scans, page planning, detail lookups, fetching and dimension rules."""

import pytest
from currant.operators.merge import JobFailed
from currant.plans import detail, staging
from currant.sources import fetch, responses
from tests.intake import frame, js, ts


def test_plan_pages_follow_the_page_formula(spark):
    counts = spark.createDataFrame([("a", 0), ("b", 9), ("c", 10), ("d", 11)], "endpoint string, count long")
    got = {}
    for r in responses.plan_pages(counts).collect():
        got.setdefault(r.endpoint, []).append(r.page)
    assert got == {"a": [1], "b": [1], "c": [1, 2], "d": [1, 2]}
    exact = {}
    for r in responses.plan_pages(counts, exact=True).collect():
        exact.setdefault(r.endpoint, []).append(r.page)
    assert exact == {"b": [1], "c": [1], "d": [1, 2]}


def test_scan_pages_skips_pages_without_results(spark):
    pages = spark.createDataFrame([
        (1, js({"count": 3, "results": [{"id": 1}, {"id": "2"}]})),
        (2, js({"count": 3, "results": []})),
        (3, js({"count": 3})),
        (4, '{"count": 3, "results": [{"id": 3'),
    ], "page int, body string")
    got = sorted((r.page, r.position, r.record.id) for r in responses.scan_pages(pages, "struct<id:string>").collect())
    assert got == [(1, 0, "1"), (1, 1, "2")]


def test_scan_nested_keeps_empty_parents(spark):
    # A made-up units response: one unit with two programs, one with none.
    body = js([{"id": 1, "title": "U1", "work_programs": [{"id": 10}, {"id": 11, "title": "T"}]},
               {"id": 2, "title": "U2", "work_programs": []}])
    resp = spark.createDataFrame([("units", body)], "request_key string, body string")
    import json
    rows = responses.scan_nested(resp, ["id", "title"], "work_programs").collect()
    got = sorted(((r.id, r.title, r.position, r.work_programs and json.loads(r.work_programs)["id"])
                  for r in rows), key=str)
    assert got == [("1", "U1", 0, 10), ("1", "U1", 1, 11), ("2", "U2", None, None)]


def test_lookup_details_repeats_repeated_keys(spark):
    keys = spark.createDataFrame([("7",), ("7",), ("8",)], "request_key string")
    resp = spark.createDataFrame([("7", ts("2024-01-01 00:00:00"), 200, js({"id": 7})),
                                  ("8", ts("2024-01-01 00:00:00"), 404, js({"detail": "missing"}))],
                                 "request_key string, fetch_ts timestamp_ntz, status_code int, body string")
    got = responses.lookup_details(keys.withColumnRenamed("request_key", "k"), resp, "k", "struct<id:string>")
    assert sorted(r.detail.id for r in got.collect()) == ["7", "7"]


def test_fetch_calls_every_request_once(spark):
    reqs = spark.createDataFrame([(str(i), f"/p/{i}") for i in range(25)], "request_key string, path string")

    def transport(path):
        return (404, "{}") if path.endswith("/3") else (200, '{"path": "%s"}' % path)

    got = fetch.fetch(reqs, transport, partitions=4).collect()
    assert sorted(r.request_key for r in got) == sorted(str(i) for i in range(25))
    assert [r.request_key for r in got if r.status_code == 404] == ["3"]


def _plans(spark, statuses):
    t = ts("2024-01-01 04:00:00")
    return frame(spark, "plan_fetches", [
        {"fetch_ts": t, "received_ts": t, "page": 1, "position": i, "id": 100 + i,
         "wp_in_academic_plan": js([{"id": i, "status": s}])} for i, s in enumerate(statuses)])


def test_two_unknown_codes_share_a_label_and_fail(spark):
    versions = staging.plan_versions(_plans(spark, ["AC", "WK", "XX", None]))
    with pytest.raises(JobFailed, match="в работе"):
        detail.build_states(versions)


def test_states_number_codes_and_ignore_null(spark):
    versions = staging.plan_versions(_plans(spark, ["RE", "AC", None, "EX"]))
    got = [tuple(r) for r in detail.build_states(versions).orderBy("id").collect()]
    assert got == [(1, "AC", "одобрено"), (2, "EX", "на экспертизе"), (3, "RE", "на доработке")]


def test_over_width_editors_are_quarantined(spark):
    t = ts("2024-01-01 05:00:00")
    # Made-up editors: one with a 7-digit staff number.
    eds = [{"id": 1, "username": "a", "isu_number": "123456"}, {"id": 2, "username": "b", "isu_number": "1234567"}]
    units = frame(spark, "unit_fetches", [{"fetch_ts": t, "fak_id": 1, "fak_title": "U", "position": 0,
                                           "wp_list": js({"id": 5, "editors": eds})}])
    loaded = detail.build_editors(staging.load_units_full(units))
    assert [r.id for r in loaded.rows.collect()] == [1]
    assert [r.id for r in loaded.quarantine.collect()] == [2]


def test_program_details_cut_codes_to_twenty_characters(spark):
    t = ts("2024-01-01 04:00:00")
    long_code = "1" * 21
    pf = frame(spark, "plan_fetches", [{"fetch_ts": t, "received_ts": t, "page": 1, "position": 0, "id": 1,
                                        "wp_in_academic_plan": js([{"id": "9", "discipline_code": long_code,
                                                                    "title": "T", "description": "",
                                                                    "status": "AC"}])}])
    got = staging.load_wp_details(staging.plan_versions(pf), "2024-01-02 04:00:00").collect()
    assert [(r.id, r.discipline_code, r.description) for r in got] == [(9, "1" * 20, "")]
