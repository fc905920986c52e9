"""A hand-derived example through staging, detail layer, marts and reports.

Three plans, three work programs (A approved with a description, B in review
without one, C in progress with an empty one), one unit listing A and B.
All names and values are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from currant.plans import detail, marts, reports, staging
from tests.intake import frame, js, ts

RUN_TS = "2024-01-02 04:00:00"
A = {"id": 1, "discipline_code": "11", "title": "Algebra", "description": "text", "status": "AC"}
B = {"id": 2, "discipline_code": "22", "title": "Biology", "description": None, "status": "EX"}
C = {"id": 3, "discipline_code": "33", "title": "Chemistry", "description": "", "status": "WK"}


def field(ap):
    return {"ap_isu_id": ap, "year": 2023, "qualification": "bachelor"}


@pytest.fixture(scope="module")
def layers(spark):
    t = ts("2024-01-01 01:00:00")
    plan_fetches = frame(spark, "plan_fetches", [
        {"fetch_ts": t, "received_ts": t, "page": 1, "position": 0, "id": 7220,
         "academic_plan_in_field_of_study": "[]", "wp_in_academic_plan": js([B])},
        {"fetch_ts": t, "received_ts": t, "page": 1, "position": 1, "id": 7221,
         "academic_plan_in_field_of_study": js([field(101)]), "wp_in_academic_plan": js([A, B])},
        {"fetch_ts": t, "received_ts": t, "page": 1, "position": 2, "id": 7222,
         "academic_plan_in_field_of_study": js([field(102), field(103)]), "wp_in_academic_plan": js([A, C, B])},
    ])
    details = frame(spark, "plan_detail_responses", [
        {"fetch_ts": t, "request_id": 7221, "status_code": 200, "body": js(
            {"id": 7221, "ap_isu_id": 101, "on_check": "verified", "laboriousness": 240,
             "academic_plan_in_field_of_study": [{"year": 2023, "qualification": "bachelor"}]})},
        {"fetch_ts": t, "request_id": 7222, "status_code": 200, "body": js(
            {"id": 7222, "ap_isu_id": 102, "on_check": "in_work", "laboriousness": 118,
             "academic_plan_in_field_of_study": [{"year": 2023, "qualification": "master"},
                                                 {"year": 2023, "qualification": "master"}]})},
    ])
    editors = [{"id": 501, "username": "u1", "first_name": "F1", "last_name": "L1", "email": "e1", "isu_number": "000501"},
               {"id": 502, "username": "u2", "first_name": "F2", "last_name": "L2", "email": "e2", "isu_number": "000502"}]
    units = frame(spark, "unit_fetches", [
        {"fetch_ts": t, "fak_id": 10, "fak_title": "Science", "position": 0,
         "wp_list": js({"id": 1, "title": "Algebra", "discipline_code": "11", "editors": editors})},
        {"fetch_ts": t, "fak_id": 10, "fak_title": "Science", "position": 1,
         "wp_list": js({"id": 2, "title": "Biology", "discipline_code": "22", "editors": []})},
    ])
    markup = frame(spark, "markup_responses", [
        {"fetch_ts": t, "request_code": "11", "status_code": 200, "body": js(
            {"id": 1, "title": "Algebra", "discipline_code": 11, "prerequisites": [], "outcomes": [1]})},
        {"fetch_ts": t, "request_code": "22", "status_code": 200, "body": js(
            {"id": 2, "title": "Biology", "discipline_code": 22, "prerequisites": [], "outcomes": []})},
        {"fetch_ts": t, "request_code": "33", "status_code": 200, "body": js(
            {"id": 3, "title": "Chemistry", "discipline_code": 33, "prerequisites": [1], "outcomes": []})},
    ])
    descriptions = frame(spark, "plan_descriptions", [])
    out = {}
    out["versions"] = staging.plan_versions(plan_fetches)
    out["su_wp"] = staging.load_units_full(units)
    out["details"] = staging.load_plan_details(details, out["versions"]).rows
    out["wp_detail"] = staging.load_wp_details(out["versions"], RUN_TS)
    out["markup"] = staging.load_markup(markup).rows
    out["editors"] = detail.build_editors(out["su_wp"]).rows
    out["states"] = detail.build_states(out["versions"])
    out["units"] = detail.build_units(out["su_wp"], descriptions).rows
    out["plans"] = detail.build_plans(out["details"], RUN_TS)
    out["wps"] = detail.build_work_programs(out["versions"], out["su_wp"], out["states"], RUN_TS)
    out["wp_editor"] = detail.build_wp_editor(out["su_wp"])
    out["wp_up"] = detail.build_wp_plan(out["versions"])
    out["m1"] = marts.mart_plan_workload(out["plans"])
    out["m2"] = marts.mart_wp_status(out["wps"], out["states"])
    out["m3"] = marts.mart_unit_wp_status(out["wps"], out["states"], out["units"], out["wp_editor"])
    out["m4"] = marts.mart_plan_wp_status(out["plans"], out["wp_up"], out["wps"], out["states"])
    return out


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple(map(str, r)))


def test_program_details_drop_missing_descriptions(layers):
    assert rows(layers["wp_detail"], "id") == [(1,), (3,)]


def test_dimensions(layers):
    assert rows(layers["editors"], "id") == [(501,), (502,)]
    assert rows(layers["states"], "id", "cop_state", "state_name") == [
        (1, "AC", "одобрено"), (2, "EX", "на экспертизе"), (3, "WK", "в работе")]
    assert rows(layers["units"], "id", "unit_title", "faculty_id") == [(10, "Science", None)]


def test_plans_keep_duplicate_fields(layers):
    assert rows(layers["plans"], "app_isu_id", "on_check", "laboriousness", "year", "qualification") == [
        (101, "verified", 240, 2023, "bachelor"),
        (102, "in_work", 118, 2023, "master"), (102, "in_work", 118, 2023, "master")]


def test_work_programs_look_up_title_and_unit_by_code(layers):
    assert rows(layers["wps"], "wp_id", "discipline_code", "wp_title", "wp_status", "unit_id", "wp_description") == [
        (1, "11", "Algebra", 1, 10, "text"), (2, "22", "Biology", 2, 10, None), (3, "33", None, 3, None, "")]


def test_links(layers):
    assert rows(layers["wp_editor"], "wp_id", "editor_id") == [(1, 501), (1, 502)]
    # Positional pairing keeps only the first n programs of each version (n fields).
    assert rows(layers["wp_up"], "wp_id", "up_id") == [(1, 101), (1, 102), (1, 103), (3, 102), (3, 103)]


def test_marts(layers):
    assert rows(layers["m1"], "app_isu_id", "on_check", "laboriousness", "year", "qualification") == [
        (101, "verified", 240, 2023, "бакалавриат"), (102, "in_work", 118, 2023, "магистратура")]
    assert rows(layers["m2"], "wp_id", "cop_state", "wp_description") == [
        (1, "AC", "text"), (2, "EX", None), (3, "WK", "")]
    assert rows(layers["m3"], *layers["m3"].columns) == [
        (1, "11", "Algebra", "одобрено", "Science", 1, 2),
        (2, "22", "Biology", "на экспертизе", "Science", 0, 0),
        (3, "33", None, "в работе", None, 1, 0)]
    # Duplicate plan rows double the annotated counts of plan 102.
    assert rows(layers["m4"], *layers["m4"].columns) == [
        (101, "одобрено", 1, 1), (102, "в работе", 1, 2), (102, "одобрено", 1, 2)]


def test_reports(layers):
    assert rows(reports.report_state_counts(layers["m4"]), "state_name", "count") == [
        ("в работе", 1), ("одобрено", 2)]
    assert rows(reports.report_workload_check(layers["m1"], 2023), "laboriousness_status", "count") == [
        ("Корректно", 1), ("Некорректно", 1)]
    for trend in (reports.report_annotation_trend, reports.report_approval_trend):
        got = trend(layers["m2"], "day").collect()
        assert [(r.time_interval, r.total, r.matched) for r in got] == [("2024-01-02", 3, 1)]
        assert got[0].share == pytest.approx(1 / 3)
    assert reports.report_unmarked_count(layers["markup"], layers["wp_up"], layers["plans"], 2023).first()[0] == 2
    worklist = reports.report_markup_worklist(layers["markup"], layers["wp_up"], layers["plans"], layers["wps"],
                                              layers["states"], min_year=2022, exclude_state="AC")
    assert [r[0] for r in worklist.collect()] == [33]


def test_worklist_not_in_with_a_null_program_id_is_empty(spark, layers):
    wps = layers["wps"].unionByName(layers["wps"].limit(1).withColumn("wp_id", F.lit(None).cast("bigint"))
                                    .withColumn("wp_status", F.lit(1)))
    worklist = reports.report_markup_worklist(layers["markup"], layers["wp_up"], layers["plans"], wps,
                                              layers["states"], min_year=2022, exclude_state="AC")
    assert worklist.count() == 0


def test_all_pairing_links_every_program_of_a_version(layers):
    links = detail.build_wp_plan(layers["versions"], pairing="all")
    assert rows(links, "wp_id", "up_id") == [
        (1, 101), (1, 102), (1, 103), (2, 101), (2, 102), (2, 103), (3, 102), (3, 103)]


def test_non_strict_states_keep_every_code(spark):
    from tests.intake import frame, js, ts
    t = ts("2024-01-01 04:00:00")
    # Made-up statuses: two codes without a named label.
    pf = frame(spark, "plan_fetches", [
        {"fetch_ts": t, "received_ts": t, "page": 1, "position": i, "id": 1 + i,
         "wp_in_academic_plan": js([{"id": i, "status": code}])} for i, code in enumerate(["WK", "XX", "AC"])])
    got = rows(detail.build_states(staging.plan_versions(pf), strict=False), "id", "cop_state", "state_name")
    assert got == [(1, "AC", "одобрено"), (2, "WK", "в работе"), (3, "XX", "в работе")]


def test_source_stamps_keep_version_times(layers):
    wps = detail.build_work_programs(layers["versions"], layers["su_wp"], layers["states"], RUN_TS, stamp="source")
    assert {str(r.update_ts) for r in wps.collect()} == {"2024-01-01 01:00:00"}


def test_distinct_marts_count_duplicates_once(layers):
    m4 = marts.mart_plan_wp_status(layers["plans"], layers["wp_up"], layers["wps"], layers["states"], distinct=True)
    assert rows(m4, *m4.columns) == [(101, "одобрено", 1, 1), (102, "в работе", 1, 1), (102, "одобрено", 1, 1)]
    doubled = layers["wp_editor"].unionByName(layers["wp_editor"])
    m3 = marts.mart_unit_wp_status(layers["wps"], layers["states"], layers["units"], doubled, distinct=True)
    assert [r.number_of_editors for r in m3.orderBy("wp_id").collect()] == [2, 0, 0]
