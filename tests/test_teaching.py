"""Disciplines of plans, missing knowledge, readiness and the replayed dashboard,
on small landings made up for the tests."""

import datetime as dt
import random

import pytest

from currant import jobs
from currant.plans import replay, staging, teaching
from tests.intake import frame, js, ts

DAY = ts("2024-01-01 02:00:00")


def structure(plan_id, blocks, days=0, status=200):
    body = blocks if isinstance(blocks, str) else js({"id": plan_id, "discipline_blocks_in_academic_plan": blocks})
    return {"fetch_ts": DAY + dt.timedelta(days=days), "request_id": 1, "status_code": status, "body": body}


def slots(*slots):
    return [{"name": "B", "modules_in_discipline_block": [{"name": "M", "slots": list(slots)}]}]


def test_disciplines_of_odd_structures(spark):
    shared = {"id": 7, "change_type": "elective", "ze_v_sem": [0, "3", 0, 2, "x", 1.5, None], "work_programs": [{"id": "11"}, {"id": 12}, {"title": "no id"}]}
    landed = frame(spark, "plan_structure_responses", [
        structure(1, slots({"id": 1, "ze_v_sem": [9], "work_programs": [{"id": 1}]})),  # replaced by the next day's
        structure("1", [
            {"name": "B", "modules_in_discipline_block": [{"name": "M", "slots": [shared, shared]}, {"slots": [shared]}, {"name": "empty", "slots": []}]},
            {"modules_in_discipline_block": [{"name": "P", "slots": [{"id": 8, "ze_v_sem": None, "work_programs": []}, {"ze_v_sem": [0, 0], "work_programs": None}]}]},
            {"name": "none"}], days=1),
        structure(1, slots({"id": 2}), days=2, status=502), structure(1, '{"id": 1, "discipline', days=2),
        structure(None, slots({"id": 3})), structure("1.5", slots({"id": 3})),
        structure(2, slots({"id": 4}), days=1), structure(2, [], days=3)])
    got = {tuple(r) for r in teaching.build_plan_disciplines(landed).collect()}
    expected = {(1, "B", m, 7, "elective", wp, 2, 4, 5) for m in ("M", None) for wp in (11, 12, None)}
    assert got == expected | {(1, None, "P", 8, None, None, None, None, None), (1, None, "P", None, None, None, None, None, 0)}
    assert teaching.build_plan_disciplines(landed.limit(0)).count() == 0


def test_prerequisite_gaps_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(1)
    rows = [(draw.randint(1, 5), draw.choice([None, *range(12)]), *(draw.choice([(None, None), (a := draw.randint(1, 8), draw.randint(a, 8))]))) for _ in range(120)]
    pick = lambda: draw.choice([None, [], [{"item": {"id": draw.choice([i, str(i)])}} for i in draw.choices(range(9), k=4)], [{"item": None}, {}, {"item": {"id": 3}}]])
    markup = [(wp, pick(), pick()) for wp in range(10)]
    programs = {}
    for plan, wp, first, last in rows:
        if wp is not None and first:
            a, b = programs.get((plan, wp), (99, 0))
            programs[plan, wp] = min(a, first), max(b, last)
    items = [{wp: {int(e["item"]["id"]) for e in m[i] or [] if e.get("item")} for wp, *m in markup} for i in (0, 1)]
    expected = set()
    for (plan, wp), (start, _) in programs.items():
        for item in items[0].get(wp, ()):
            ends = [end for (p, other), (_, end) in programs.items() if p == plan and other != wp and item in items[1].get(other, ())]
            if not ends or min(ends) >= start:
                expected.add((plan, wp, item, start, min(ends, default=None), "taught_too_late" if ends else "never_taught"))
    disciplines = spark.createDataFrame(rows, "plan_id long, wp_id long, first_semester int, last_semester int")
    table = spark.createDataFrame([(wp, p if p is None else js(p), o if o is None else js(o)) for wp, p, o in markup], "id long, prerequisites string, outcomes string")
    found = teaching.plan_prerequisite_gaps(disciplines, table).collect()
    assert len(found) == len(expected) > 10 and {tuple(r) for r in found} == expected


def test_workload_findings(spark):
    level = lambda *names: js([{"qualification": n} for n in names])
    details = spark.createDataFrame([
        (1, 240, level("bachelor", "bachelor", "master")), (2, 120, level("master")), (3, None, level("master")), (4, 240, level("bachelor")),
        (5, 240, level(None, "specialist")), (6, 1, level("bachelor")), (7, 1, "[]"), (8, 1, None)], f"id long, laboriousness int, {staging.AP} string")
    disciplines = spark.createDataFrame([
        (1, 10, 100), (1, 10, 200), (1, 11, 40), (1, None, 7), (2, 12, 119), (3, 13, 120), (3, 14, None), (6, None, 240)], "plan_id long, slot_id long, credits int")
    found = {(r.plan_id, r.qualification): (r.block_credits, r.finding) for r in teaching.plan_workload_diagnosis(details, disciplines).collect()}
    assert found == {(1, "bachelor"): (240, "correct"), (1, "master"): (240, "both_wrong"), (2, "master"): (119, "blocks_wrong"), (3, "master"): (120, "declared_wrong"),
                     (4, "bachelor"): (None, "no_blocks"), (5, None): (None, "no_rule"), (5, "specialist"): (None, "no_rule"), (6, "bachelor"): (0, "both_wrong")}


def test_plan_details_belong_to_the_plan_that_the_body_names(spark):
    versions = spark.createDataFrame([(8000,), (8001,), (8002,), (5,)], "id long")
    reply = lambda request, body, day=0: {"fetch_ts": DAY + dt.timedelta(days=day), "request_id": request, "status_code": 200, "body": js(body)}
    responses = frame(spark, "plan_detail_responses", [
        reply(8000, {"id": 9000, "laboriousness": 1}), reply(8001, {"id": "9000", "laboriousness": 2}, 1), reply(8001, {"laboriousness": 3}),
        reply(8002, {"id": 8002, "laboriousness": 4}), reply(5, {"id": 8001, "laboriousness": 5}), reply(7777, {"id": 8000, "laboriousness": 6})])
    loaded = staging.load_plan_details(responses, versions)
    assert {(r.id, r.laboriousness) for r in loaded.rows.collect()} == {(9000, 1), (8002, 4)}
    assert [r.request_id for r in loaded.quarantine.collect()] == [8001]
    assert staging.load_plan_details(responses, versions, target=loaded.rows).rows.count() == 0


def test_dashboard_by_run_equals_a_plain_replay(spark):
    draw = random.Random(2)
    fetches, details = [], []
    for day in (0, 3, 4, 9, 11):
        for position in range(draw.randint(1, 6)):
            programs = [{"id": draw.choice([i, str(i)]), "description": draw.choice([None, "", "text"]), "status": draw.choice(["AC", "WK", None])}
                        for i in draw.choices(range(8), k=draw.randint(0, 4))]
            fetches.append({"fetch_ts": DAY + dt.timedelta(days=day, minutes=position), "page": 1, "position": position, "id": draw.randint(1, 4), staging.WP: js(programs)})
    fetches.append({"fetch_ts": DAY + dt.timedelta(days=12), "page": 1, "position": 0, "id": None, staging.WP: js([{"id": 99}])})  # a run of its own, but no valid record
    for day in (0, 2, 3, 10, 20):  # some between runs, one after the last
        for _ in range(4):
            fields = [{"year": draw.choice([2023, "2023", 2022]), "qualification": draw.choice(["bachelor", "master", None])} for _ in range(draw.randint(0, 3))]
            details.append({"fetch_ts": DAY + dt.timedelta(days=day), "request_id": 1, "status_code": draw.choice([200, 200, 502]), "body": js(
                {"id": draw.randint(1, 4), "on_check": draw.choice(["verified", None]), "laboriousness": draw.choice([240, "120", None]), staging.AP: fields})})
    import json
    expected = []
    for run in sorted({f["fetch_ts"].date() for f in fetches}):
        programs, plans = {}, {}
        for f in sorted(fetches, key=lambda f: f["fetch_ts"]):
            if f["fetch_ts"].date() <= run and f["id"] is not None:
                programs |= {int(p["id"]): p for p in json.loads(f[staging.WP])}
        for d in sorted(details, key=lambda d: (d["fetch_ts"], d["body"])):
            if d["fetch_ts"].date() <= run and d["status_code"] == 200:
                plans[json.loads(d["body"])["id"]] = json.loads(d["body"])
        fields = [(p, f) for p in plans.values() for f in p[staging.AP] if int(f["year"]) == 2023]
        right = [1 for p, f in fields if (f["qualification"], int(p["laboriousness"] or 0)) in (("bachelor", 240), ("master", 120))]
        counts = [len(programs), sum(bool(p["description"]) for p in programs.values()), sum(p["status"] == "AC" for p in programs.values()),
                  len(fields), sum(p["on_check"] == "verified" for p, _ in fields), len(fields) - len(right)]
        expected.append((run, *counts))
    found = replay.dashboard_by_run(frame(spark, "plan_fetches", fetches), frame(spark, "plan_detail_responses", details), 2023).orderBy("run_date").collect()
    assert [(r.run_date, r.programs, r.annotated, r.approved, r.plan_fields, r.verified, r.incorrect) for r in found] == expected
    for r in found:
        assert r.approval_share == (r.approved / r.programs if r.programs else None) and r.incorrect_share == (r.incorrect / r.plan_fields if r.plan_fields else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_landed_row_has_one_fate(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    found = jobs.load_reconciliation(spark, folder).collect()
    assert all(r.landed == r.repeated + r.rejected + r.stored + r.known and min(r[2:]) >= 0 for r in found)
    stored = {"plans": jobs.load_work_programs, "units": jobs.load_units_incremental, "plan_details": jobs.load_plan_details}
    for source, load in stored.items():
        assert sum(r.stored for r in found if r.source == source) == load(spark, folder).count() > 0


def test_fates_of_a_small_landing(spark):
    from currant.plans import audits
    plan = lambda day, position, id, programs: {"fetch_ts": DAY + dt.timedelta(days=day), "page": 1, "position": position, "id": id, staging.WP: programs}
    plans = frame(spark, "plan_fetches", [plan(0, 0, 8000, "[]"), plan(0, 0, 8000, "[]"), plan(0, 1, 8000, "[ ]"), plan(0, 2, None, "[]"), plan(1, 0, 8000, "[]"), plan(1, 0, 8001, "[")])
    units = frame(spark, "unit_fetches", [{"fetch_ts": DAY, "fak_id": 1, "position": p, "wp_list": w} for p, w in ((0, '{"id": 1}'), (1, '{"id": 2}'), (1, '{"id": 2}'), (None, None))])
    details = frame(spark, "plan_detail_responses", [{"fetch_ts": DAY, "request_id": r, "status_code": s, "body": b} for r, s, b in
                                                     ((8000, 200, '{"id": 8000}'), (8000, 200, '{"id": 8000, "a": 1}'), (8000, 404, "{}"), (9, 200, '{"id": 9}'))])
    versions = staging.plan_versions(plans)
    found = audits.load_reconciliation(plans, units, details, versions, staging.load_units_incremental(units), staging.load_plan_details(details, versions).rows)
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert {tuple(r) for r in found.collect()} == {("plans", first, 4, 1, 1, 1, 1), ("plans", second, 2, 0, 1, 0, 1), ("units", first, 4, 1, 1, 2, 0), ("plan_details", first, 4, 0, 2, 1, 1)}
