"""Refresh runs: the daily load from landed intake to dashboard reports.

A run writes each layer to a ``Warehouse`` in dependency order: staging
(with the quarantine tables), detail layer, markup, marts, reports, then the
type 2 histories.  Every finished step leaves a
marker under ``_runs/<run_id>``; running the same run id again after a stop
skips the finished steps and continues, so a restart repeats at most the
step that was interrupted.  Each step replaces whole tables by writing a
new version, so readers never see a table empty or half written.  Appended
parts carry the run id and are written once for each, so repeating an
interrupted step adds nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from currant.operators.merge import new_versions
from currant.plans import audits, detail, history, marts, reports, staging, teaching
from currant.plans.common import following_run, run_date
from currant.session import scratch_path
from currant.sources.intake import Intake
from currant.sources.store import Warehouse

TREND_GRAIN = "week"
# Independent steps submitted at the same time.
PARALLEL_STEPS = 4

STAGING_TABLES = ["stg_work_programs", "stg_practice", "stg_su_wp", "stg_evaluation_tools",
                  "stg_up_detail", "stg_wp_detail"]
DETAIL_TABLES = ["dds_editors", "dds_states", "dds_units", "dds_up", "dds_wp", "dds_wp_editor", "dds_wp_up"]
MART_TABLES = ["cdm_up_lab", "cdm_wp_statuses", "cdm_su_wp_statuses", "cdm_up_wp_statuses"]
TEACHING_TABLES = ["dds_plan_disciplines", "report_prerequisite_gaps"]
HISTORY_TABLES = ["hist_plan_versions", "hist_wp_status", "hist_editors", "hist_markup"]
REPORT_TABLES = ["report_state_counts", "report_workload_check", "report_annotation_trend",
                 "report_approval_trend", "report_unmarked_count", "report_markup_worklist"]


class Run:
    """One refresh run against a warehouse, with resumable steps."""

    def __init__(self, spark: SparkSession, intake_dir: str, warehouse: Warehouse,
                 run_id: str, run_ts=None):
        self.spark = spark
        self.intake = Intake(spark, intake_dir)
        self.wh = warehouse
        self.run_id = run_id
        self.run_ts = run_ts if run_ts is not None else following_run(self.intake.plan_fetches)

    def _marker(self, step: str):
        return self.wh._Path(f"{self.wh.root}/_runs/{self.run_id}/{step}")

    def done(self, step: str) -> bool:
        return self.wh._fs.exists(self._marker(step))

    def step(self, name: str, action) -> None:
        if self.done(name):
            return
        action()
        self.wh._fs.create(self._marker(name), True).close()

    def steps(self, named_actions) -> None:
        """Run independent steps at the same time: each is a separate Spark
        job submitted from its own thread, so small steps share the cluster
        instead of waiting in line.  The first failure is raised after all
        steps have ended, and finished steps keep their markers."""
        named_actions = [(n, a) for n, a in named_actions if not self.done(n)]
        if len(named_actions) <= 1:
            for name, action in named_actions:
                self.step(name, action)
            return
        with ThreadPoolExecutor(max_workers=min(PARALLEL_STEPS, len(named_actions))) as pool:
            futures = [pool.submit(self.step, name, action) for name, action in named_actions]
        for f in futures:
            f.result()

    def _read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        if not self.wh.exists(name):
            return None
        return self.wh.read(name, schema)

    def _versions(self) -> DataFrame:
        """The staged plan versions, each at the earliest time recorded for it."""
        stored = self.wh.read("stg_work_programs")
        times = self._read("stg_work_program_times")
        return stored if times is None else staging.at_earliest_times(stored, times)

    # -- staging ------------------------------------------------------------
    def staging(self) -> None:
        i = self.intake

        def work_programs():
            stored = self._read("stg_work_programs")
            loaded = staging.load_work_programs(i.plan_fetches, stored)
            self.wh.append("stg_work_programs", loaded.rows, self.run_id)
            if stored is not None:
                self.wh.append("stg_work_program_times", staging.earlier_times(i.plan_fetches, self._versions()),
                               self.run_id)
            rejected = new_versions(self._read("quarantine_plan_fetches"), loaded.quarantine,
                                    loaded.quarantine.columns)
            self.wh.append("quarantine_plan_fetches", rejected, self.run_id)

        def practice():
            loaded = staging.load_practice(i.practice_records)
            self.wh.replace("stg_practice", loaded.rows)
            self.wh.replace("quarantine_practice", loaded.quarantine)

        def units():
            self.wh.replace("stg_su_wp", staging.load_units_full(i.unit_fetches))

        def unit_runs():
            self.wh.append("stg_su_wp_runs", staging.load_units_incremental(
                i.unit_fetches, self._read("stg_su_wp_runs")), self.run_id)

        def tools():
            loaded = staging.load_evaluation_tools(i.assessment_pages, self._read("stg_evaluation_tools"))
            self.wh.replace("stg_evaluation_tools", loaded.rows)
            self.wh.replace("quarantine_assessment_pages", loaded.quarantine)

        def details():
            versions = self.wh.read("stg_work_programs")
            loaded = staging.load_plan_details(i.plan_detail_responses, versions, self._read("stg_up_detail"))
            self.wh.append("stg_up_detail", loaded.rows, self.run_id)
            self.wh.replace("quarantine_plan_detail_responses", loaded.quarantine)

        def wp_details():
            self.wh.append("stg_wp_detail", staging.load_wp_details(self._versions(), self.run_ts), self.run_id)

        def malformed():
            self.wh.replace("quarantine_malformed_json", audits.quarantine_malformed_json(
                i.plan_fetches, i.unit_fetches, i.assessment_pages, i.plan_detail_responses,
                i.markup_responses))
            self.wh.replace("quarantine_detail_validation",
                            audits.detail_response_validation(i.plan_detail_responses))

        self.steps([("stg_work_programs", work_programs), ("stg_practice", practice),
                    ("stg_su_wp", units), ("stg_su_wp_runs", unit_runs), ("stg_evaluation_tools", tools),
                    ("quarantine_malformed_json", malformed)])
        # Both read the staged plan versions.
        self.steps([("stg_up_detail", details), ("stg_wp_detail", wp_details)])

    # -- histories ------------------------------------------------------------
    def histories(self) -> None:
        i = self.intake
        self.steps([(name, lambda name=name, build=build: self.wh.replace(name, build()))
                    for name, build in [
                        ("hist_plan_versions", lambda: history.plan_version_history(i.plan_fetches)),
                        ("hist_wp_status", lambda: history.wp_status_history(i.plan_fetches)),
                        ("hist_editors", lambda: history.editor_history(i.unit_fetches)),
                        ("hist_markup", lambda: history.markup_history(i.markup_responses))]])

    # -- detail layer -------------------------------------------------------
    def detail_layer(self) -> None:
        versions = self._versions
        su_wp = lambda: self.wh.read("stg_su_wp")

        def editors():
            loaded = detail.build_editors(su_wp(), self._read("dds_editors"))
            self.wh.replace("dds_editors", loaded.rows)
            self.wh.replace("quarantine_editors", loaded.quarantine)

        def states():
            self.wh.replace("dds_states", detail.build_states(versions()))

        def units():
            loaded = detail.build_units(su_wp(), self.intake.plan_descriptions, self._read("dds_units"))
            self.wh.replace("dds_units", loaded.rows)
            self.wh.replace("quarantine_units", loaded.quarantine)

        def plans():
            self.wh.replace("dds_up", detail.build_plans(self.wh.read("stg_up_detail"), self.run_ts))

        def wps():
            self.wh.replace("dds_wp", detail.build_work_programs(
                versions(), su_wp(), self.wh.read("dds_states"), self.run_ts))

        self.steps([("dds_editors", editors), ("dds_states", states), ("dds_units", units),
                    ("dds_up", plans),
                    ("dds_wp_editor", lambda: self.wh.replace("dds_wp_editor", detail.build_wp_editor(su_wp()))),
                    ("dds_wp_up", lambda: self.wh.replace("dds_wp_up", detail.build_wp_plan(versions())))])
        # Work-program rows need the status ids.
        self.step("dds_wp", wps)

    # -- markup -------------------------------------------------------------
    def markup(self, responses: DataFrame | None = None) -> None:
        def load():
            loaded = staging.load_markup(self.intake.markup_responses if responses is None else responses,
                                         self._read("stg_wp_markup"))
            self.wh.replace("stg_wp_markup", loaded.rows)
        self.step("stg_wp_markup", load)

    # -- marts --------------------------------------------------------------
    def marts(self) -> None:
        r = self.wh.read
        self.steps([
            ("cdm_up_lab", lambda: self.wh.replace("cdm_up_lab", marts.mart_plan_workload(r("dds_up")))),
            ("cdm_wp_statuses", lambda: self.wh.replace(
                "cdm_wp_statuses", marts.mart_wp_status(r("dds_wp"), r("dds_states")))),
            ("cdm_su_wp_statuses", lambda: self.wh.replace(
                "cdm_su_wp_statuses", marts.mart_unit_wp_status(r("dds_wp"), r("dds_states"), r("dds_units"),
                                                                r("dds_wp_editor")))),
            ("cdm_up_wp_statuses", lambda: self.wh.replace(
                "cdm_up_wp_statuses", marts.mart_plan_wp_status(r("dds_up"), r("dds_wp_up"), r("dds_wp"),
                                                                r("dds_states"))))])

    # -- reports ------------------------------------------------------------
    def reports(self) -> None:
        r = self.wh.read
        jobs = {
            "report_state_counts": lambda: reports.report_state_counts(r("cdm_up_wp_statuses")),
            "report_workload_check": lambda: reports.report_workload_check(r("cdm_up_lab")),
            "report_annotation_trend": lambda: reports.report_annotation_trend(r("cdm_wp_statuses"), TREND_GRAIN),
            "report_approval_trend": lambda: reports.report_approval_trend(r("cdm_wp_statuses"), TREND_GRAIN),
            "report_unmarked_count": lambda: reports.report_unmarked_count(r("stg_wp_markup"), r("dds_wp_up"), r("dds_up")),
            "report_markup_worklist": lambda: reports.report_markup_worklist(
                r("stg_wp_markup"), r("dds_wp_up"), r("dds_up"), r("dds_wp"), r("dds_states")),
        }
        self.steps([(name, lambda name=name, build=build: self.wh.replace(name, build()))
                    for name, build in jobs.items()])

    # -- what plans teach ---------------------------------------------------
    def teaching(self) -> None:
        self.step("dds_plan_disciplines", lambda: self.wh.replace(
            "dds_plan_disciplines", teaching.build_plan_disciplines(self.intake.plan_structure_responses)))
        self.step("report_prerequisite_gaps", lambda: self.wh.replace(
            "report_prerequisite_gaps", teaching.plan_prerequisite_gaps(self.wh.read("dds_plan_disciplines"), self.wh.read("stg_wp_markup"))))

    def daily(self) -> None:
        self.staging()
        self.detail_layer()
        self.markup()
        self.teaching()
        self.marts()
        self.reports()
        self.histories()


def table_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """Rows per written table, read back from the warehouse."""
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n in names if wh.exists(n)]
    return reduce(DataFrame.unionByName, parts)


def _fresh_run(spark: SparkSession, intake_dir: str, label: str) -> Run:
    root = scratch_path(spark, label)
    return Run(spark, intake_dir, Warehouse(spark, root), run_id="run-1")


def staging_refresh_job(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Stage a landing folder into a new warehouse; rows per staged table."""
    run = _fresh_run(spark, intake_dir, "staging-refresh")
    run.staging()
    return table_counts(run.wh, STAGING_TABLES)


def detail_layer_refresh_job(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Stage, then rebuild the detail layer; rows per detail table."""
    run = _fresh_run(spark, intake_dir, "detail-refresh")
    run.staging()
    run.detail_layer()
    return table_counts(run.wh, DETAIL_TABLES)


def mart_refresh_job(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Stage, build the detail layer, then rebuild the marts from it alone."""
    run = _fresh_run(spark, intake_dir, "mart-refresh")
    run.staging()
    run.detail_layer()
    run.marts()
    return table_counts(run.wh, MART_TABLES)


def daily_refresh_job(spark: SparkSession, intake_dir: str) -> DataFrame:
    """The whole daily run; rows per table of every layer."""
    run = _fresh_run(spark, intake_dir, "daily-refresh")
    run.daily()
    return table_counts(run.wh, STAGING_TABLES + DETAIL_TABLES + ["stg_wp_markup"] + MART_TABLES + REPORT_TABLES
                        + TEACHING_TABLES + HISTORY_TABLES)


def markup_refresh_cycle(run: Run) -> DataFrame:
    """Day over day: the worklist of codes with empty markup drives the day's
    markup requests, whose responses update the markup, which shrinks the
    next day's worklist.  Responses landed on a day answer that day's
    requests; codes are matched after trimming the requested text.  On the
    first day no markup is stored yet, so every response of that day is
    loaded to seed it.

    Returns per day: worklist size, codes answered, and the worklist after
    the day's update.
    """
    r = run.wh.read
    days = [d[0] for d in run.intake.markup_responses.select(run_date(F.col("fetch_ts")).alias("d"))
            .distinct().orderBy("d").collect()]
    out = []
    for day in days:
        worklist = reports.report_markup_worklist(
            r("stg_wp_markup") if run.wh.exists("stg_wp_markup") else
            run.spark.createDataFrame([], "id bigint, title string, discipline_code int, prerequisites string, outcomes string"),
            r("dds_wp_up"), r("dds_up"), r("dds_wp"), r("dds_states"))
        before = worklist.count()
        todays = run.intake.markup_responses.where(run_date(F.col("fetch_ts")) == F.lit(day))
        if run.wh.exists("stg_wp_markup"):
            answered = todays.join(worklist.select(F.col("discipline_code").cast("string").alias("_code")),
                                   F.trim(todays.request_code) == F.col("_code"), "left_semi")
        else:
            answered = todays
        n_answered = answered.count()
        loaded = staging.load_markup(answered, run._read("stg_wp_markup"))
        run.wh.replace("stg_wp_markup", loaded.rows)
        after = reports.report_markup_worklist(r("stg_wp_markup"), r("dds_wp_up"), r("dds_up"), r("dds_wp"),
                                               r("dds_states")).count()
        out.append((day, before, n_answered, after))
    return run.spark.createDataFrame(out, "run_date date, worklist bigint, answered bigint, remaining bigint")


def markup_refresh_cycle_job(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Stage and build the detail layer, then run the markup cycle day by day;
    per day the worklist size, the codes answered and what remains."""
    run = _fresh_run(spark, intake_dir, "markup-cycle")
    run.staging()
    run.detail_layer()
    return markup_refresh_cycle(run)
