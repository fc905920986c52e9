"""Refresh runs resume after a stop and repeat without adding rows."""

import tempfile

from currant.plans.refresh import Run, table_counts, STAGING_TABLES, DETAIL_TABLES, MART_TABLES
from currant.plans.staging import load_units_incremental
from currant.sources.intake import Intake
from currant.sources.store import Warehouse
from tests.rows import spark_rows


def test_daily_run_resumes_and_reruns_add_nothing(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="currant-refresh-"))
    stopped = Run(spark, sf001, wh, run_id="day-1", run_ts="2025-01-04 04:00:00")
    stopped.staging()                       # the run stops after staging
    resumed = Run(spark, sf001, wh, run_id="day-1", run_ts="2025-01-04 04:00:00")
    assert resumed.done("stg_work_programs")
    resumed.daily()
    names = STAGING_TABLES + DETAIL_TABLES + MART_TABLES
    first = {r.table_name: r.rows for r in table_counts(wh, names).collect()}
    # The next day's run over the same landing: appends add nothing new except
    # the program details, which every run appends with its own stamp.
    Run(spark, sf001, wh, run_id="day-2", run_ts="2025-01-05 04:00:00").daily()
    second = {r.table_name: r.rows for r in table_counts(wh, names).collect()}
    assert second.pop("stg_wp_detail") == 2 * first.pop("stg_wp_detail")
    assert second == first
    assert wh.read("stg_work_programs").count() == first["stg_work_programs"]


def test_repeating_an_interrupted_step_adds_nothing(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="currant-refresh-"))
    appended = ["stg_work_programs", "quarantine_plan_fetches", "stg_su_wp_runs", "stg_up_detail", "stg_wp_detail"]

    class Interrupted(Run):
        """Stops after each step's tables are written, before the step is marked as done."""

        def step(self, name, action):
            action()

    counts = []
    for kind, run_id in [(Interrupted, "day-1"), (Run, "day-1"), (Run, "day-2")]:
        kind(spark, sf001, wh, run_id=run_id, run_ts="2025-01-04 04:00:00").staging()
        counts.append({name: wh.read(name).count() for name in appended})
    assert counts[1] == counts[0]
    assert counts[2] == {**counts[0], "stg_wp_detail": 2 * counts[0]["stg_wp_detail"]}
    expected = load_units_incremental(Intake(spark, sf001).unit_fetches)
    assert spark_rows(wh.read("stg_su_wp_runs")) == spark_rows(expected)
