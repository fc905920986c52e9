"""Laws of the incremental loads: split runs, replays and restarts change nothing."""

import pytest
from pyspark.sql import functions as F

from currant.plans import staging
from currant.sources.intake import read_intake
from tests.intake import frame, js, ts
from tests.rows import spark_rows


def runs(df):
    return sorted(r[0] for r in df.select(F.to_date("fetch_ts")).distinct().collect())


def one_run(df, day):
    return df.where(F.to_date("fetch_ts") == F.lit(day))


def test_plan_versions_a_b_a_keeps_two_rows(spark):
    # Made-up plan payloads: A, then B, then A again with reordered keys.
    a1 = js([{"id": 1, "status": "AC"}])
    b = js([{"id": 1, "status": "EX"}])
    a2 = '[{"status": "AC", "id": 1}]'
    quoted = js([{"id": "1", "status": "AC"}])
    rows = [{"fetch_ts": ts(f"2024-0{m}-01 04:00:00"), "received_ts": ts(f"2024-0{m}-01 04:00:01"), "page": 1,
             "position": 0, "id": 7, "academic_plan_in_field_of_study": "[]", "wp_in_academic_plan": p}
            for m, p in [(1, a1), (2, b), (3, a2), (4, quoted)]]
    rows.append({"fetch_ts": ts("2024-05-01 04:00:00"), "received_ts": ts("2024-05-01 04:00:00"), "page": 1,
                 "position": 1, "id": None, "wp_in_academic_plan": a1})
    rows.append({"fetch_ts": ts("2024-05-01 04:00:00"), "received_ts": ts("2024-05-01 04:00:00"), "page": 1,
                 "position": 2, "id": 8, "wp_in_academic_plan": '[{"id": 1'})
    loaded = staging.load_work_programs(frame(spark, "plan_fetches", rows))
    got = sorted((r.update_ts.month, r.wp_in_academic_plan) for r in loaded.rows.collect())
    assert [m for m, _ in got] == [1, 2, 4]
    assert sorted(r.problem for r in loaded.quarantine.collect()) == ["malformed_json", "null_id"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_plan_versions_run_by_run_equal_all_at_once(spark, data_dir, folder_name):
    pf = read_intake(spark, f"{data_dir}/{folder_name}", "plan_fetches")
    stored = None
    for day in runs(pf):
        new = staging.load_work_programs(one_run(pf, day), stored).rows
        new = spark.createDataFrame(new.collect(), new.schema)
        stored = new if stored is None else stored.unionByName(new)
    assert spark_rows(stored) == spark_rows(staging.load_work_programs(pf).rows)
    assert staging.load_work_programs(pf, stored).rows.count() == 0


def test_a_record_that_lands_later_but_was_fetched_earlier_sets_the_time(spark):
    # Made-up plan payload, fetched on two days.
    rows = [{"fetch_ts": ts(f"2024-01-0{day} 04:00:00"), "received_ts": ts(f"2024-01-0{day} 04:00:01"), "page": 1,
             "position": 0, "id": 7, "wp_in_academic_plan": "[]"} for day in (1, 2)]
    both = frame(spark, "plan_fetches", rows)
    early, late = frame(spark, "plan_fetches", rows[:1]), frame(spark, "plan_fetches", rows[1:])
    stored = staging.load_work_programs(late).rows
    assert staging.load_work_programs(early, stored).rows.count() == 0
    times = staging.earlier_times(early, stored)
    assert spark_rows(staging.at_earliest_times(stored, times)) == spark_rows(staging.load_work_programs(both).rows)
    assert staging.earlier_times(late, stored).count() == 0


def _units_sequential(rows):
    """Brute-force reference: process runs in date order, keeping the rows stored so far."""
    import json
    from collections import defaultdict

    def key(text):
        if text is None:
            return None
        try:
            return json.dumps(json.loads(text), sort_keys=True)
        except ValueError:
            return "\0" + text
    listings = defaultdict(set)
    for r in rows:
        if r.position is not None:
            listings[(r.fak_id, r.fetch_ts.date())].add((r.fetch_ts, r.fak_id, r.fak_title, r.position, r.wp_list))
    stored = defaultdict(set)
    out = []
    for (fak, day) in sorted(listings, key=lambda k: (k[1], str(k[0]))):
        lrows = listings[(fak, day)]
        first = min(lrows, key=lambda r: (r[3], key(r[4]) is not None, key(r[4]) or ""))
        if key(first[4]) in stored[fak]:
            continue
        update = min(r[0] for r in lrows)
        for r in lrows:
            out.append((r[1], r[2], r[4], update))
        stored[fak] |= {key(r[4]) for r in lrows}
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_units_incremental_matches_sequential_reference(spark, data_dir, folder_name):
    uf = read_intake(spark, f"{data_dir}/{folder_name}", "unit_fetches")
    got = spark_rows(staging.load_units_incremental(uf))
    expected = sorted(_units_sequential(uf.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))
    from tests.rows import normalised
    assert got == normalised(expected)


def test_units_incremental_run_by_run_equal_all_at_once(spark, sf001):
    uf = read_intake(spark, sf001, "unit_fetches")
    stored = None
    for day in runs(uf):
        new = staging.load_units_incremental(one_run(uf, day), stored)
        new = spark.createDataFrame(new.collect(), new.schema)
        stored = new if stored is None else stored.unionByName(new)
    assert spark_rows(stored) == spark_rows(staging.load_units_incremental(uf))
    assert staging.load_units_incremental(uf, stored).count() == 0


@pytest.mark.parametrize("load,table", [(staging.load_evaluation_tools, "assessment_pages"),
                                        (staging.load_markup, "markup_responses")])
def test_upserts_run_by_run_equal_all_at_once_and_replays_change_nothing(spark, sf001, load, table):
    src = read_intake(spark, sf001, table)
    stored = None
    for day in runs(src):
        stored = load(one_run(src, day), stored).rows
        stored = spark.createDataFrame(stored.collect(), stored.schema)
    whole = load(src).rows
    assert spark_rows(stored) == spark_rows(whole)
    first_day = runs(src)[0]
    assert spark_rows(load(one_run(src, first_day), stored).rows) == spark_rows(whole)


def test_plan_details_are_never_refreshed(spark, sf001):
    pf = read_intake(spark, sf001, "plan_fetches")
    pd_ = read_intake(spark, sf001, "plan_detail_responses")
    versions = staging.plan_versions(pf)
    first = staging.load_plan_details(pd_, versions).rows
    stored = spark.createDataFrame(first.collect(), first.schema)
    assert staging.load_plan_details(pd_, versions, stored).rows.count() == 0
    assert stored.groupBy("id").count().where("count > 1").count() == 0


def test_against_latest_stores_a_return_to_an_earlier_payload(spark):
    # Made-up payloads: A, B, A again, then A once more.
    pays = [js([{"id": 1, "status": s}]) for s in ("AC", "EX", "AC", "AC")]
    rows = [{"fetch_ts": ts(f"2024-0{m}-01 04:00:00"), "received_ts": ts(f"2024-0{m}-01 04:00:01"), "page": 1,
             "position": 0, "id": 7, "wp_in_academic_plan": p} for m, p in zip(range(1, 5), pays)]
    pf = frame(spark, "plan_fetches", rows)
    got = sorted(r.update_ts.month for r in staging.load_work_programs(pf, against="latest").rows.collect())
    assert got == [1, 2, 3]
    stored = staging.load_work_programs(one_run(pf, runs(pf)[0]), against="latest").rows
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    later = pf.where(F.to_date("fetch_ts") > F.lit(runs(pf)[0]))
    got = sorted(r.update_ts.month for r in staging.load_work_programs(later, stored, against="latest").rows.collect())
    assert got == [2, 3]
