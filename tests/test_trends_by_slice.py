"""Trends per slice, on a hand-made example and against a plain recomputation."""

import collections
import json

from currant import jobs
from currant.plans import insights
from tests.intake import js, ts

WEEK = "week"


def _versions(spark, rows):
    return spark.createDataFrame(rows, "id long, academic_plan_in_field_of_study string, wp_in_academic_plan string, update_ts timestamp_ntz")


def _program(number, status="AC", description="text"):
    return {"id": number, "discipline_code": "1", "title": "t", "description": description, "status": status}


def test_every_slice_of_a_small_example(spark):
    # Made-up plans: program 1 in two fields, one without a description; program 2 in a plan without fields.
    fields = [{"ap_isu_id": 10, "year": 2024, "qualification": "master"}, {"ap_isu_id": "11", "year": "2023", "qualification": "master"}]
    versions = _versions(spark, [
        (1, js(fields), js([_program(1), _program(1)]), ts("2024-01-01 04:00:00")),
        (1, js(fields[:1]), js([_program(1, "EX", "")]), ts("2024-01-09 04:00:00")),
        (2, "[]", js([_program(2, "EX", None), _program(3, None)]), ts("2024-01-01 04:00:00")),
        # The same program version as in the first plan: no field of its own, yet it isn't without one.
        (3, None, js([_program(1)]), ts("2024-01-01 04:00:00"))])
    editors = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, None)], "wp_id long, editor_id long")
    described = spark.createDataFrame([(10, 500)], "id long, edu_program_id long")
    got = collections.defaultdict(list)
    for r in sorted(insights.trends_by_slice(versions, editors, described, WEEK).collect(), key=lambda r: r.time_interval):
        got[r.slice, r.value, r.year].append((r.total, r.annotated, r.approved))
        assert (r.annotation_share, r.approval_share) == (r.annotated / r.total, r.approved / r.total)
    assert got == {
        ("programme", "500", 2024): [(1, 1, 1), (2, 1, 1)], ("programme", None, 2023): [(1, 1, 1)], ("programme", None, None): [(1, 0, 0)],
        ("degree", "master", None): [(1, 1, 1), (2, 1, 1)], ("degree", None, None): [(1, 0, 0)],
        ("academic_year", "2024/2025", None): [(1, 1, 1), (2, 1, 1)],
        ("editor", "7", None): [(1, 1, 1), (2, 1, 1)], ("editor", "8", None): [(1, 1, 1), (2, 1, 1)], ("editor", None, None): [(1, 0, 0)]}


def test_last_totals_equal_a_plain_recomputation(spark, sf001):
    layers = jobs.Layers(spark, sf001)
    fields, number = collections.defaultdict(set), lambda v: None if v is None else int(v)
    for v in layers.versions.collect():
        for p in json.loads(v.wp_in_academic_plan or "[]"):
            if p.get("id") is not None and p.get("status") is not None:
                fields[int(p["id"]), v.update_ts, p.get("description"), p["status"]] |= {
                    (number(f.get("ap_isu_id")), number(f.get("year")), f.get("qualification")) for f in json.loads(v.academic_plan_in_field_of_study or "[]")}
    programmes = {r.id: r.edu_program_id for r in layers.intake.plan_descriptions.collect()}
    editors = collections.defaultdict(set)
    for r in layers.wp_editor.where("editor_id is not null").collect():
        editors[r.wp_id].add(str(r.editor_id))
    expected = collections.Counter()
    for row, listed in fields.items():
        listed = listed or {(None, None, None)}
        places = {("programme", None if programmes.get(a) is None else str(programmes[a]), y) for a, y, _ in listed}
        places |= {("degree", q, None) for _, _, q in listed} | {("editor", e, None) for e in editors[row[0]] or {None}}
        expected.update(places | {("academic_year", f"{y}/{y + 1}", None) for _, y, _ in listed if y in (2024, 2025)})
    got = insights.trends_by_slice(layers.versions, layers.wp_editor, layers.intake.plan_descriptions, WEEK)
    assert {(r.slice, r.value, r.year): r.n for r in got.groupBy("slice", "value", "year").agg({"total": "max"}).withColumnRenamed("max(total)", "n").collect()} == expected
