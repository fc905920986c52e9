"""Named jobs over one intake folder.

Each public function takes a SparkSession and the folder of landed intake
tables and returns the job's result as a DataFrame.  ``Layers`` builds the
staging, detail and mart layers lazily from the same intake, as a first full
load would store them, so every job composes into a single Catalyst plan.
The refresh jobs in ``currant.plans.refresh`` write the same layers to a
warehouse instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from currant.plans import audits, detail, detail_fetch, history, insights, known_history, marts, page_fetch, replay, reports, staging, teaching
from currant.plans.common import following_run
from currant.session import checkpoint_root, scratch_path
from currant.sources.intake import INTAKE_TABLES, Intake
from currant.sources.store import Warehouse

TREND_GRAIN = "week"


class Layers:
    """Staging, detail layer and marts of one intake, built on first use."""

    def __init__(self, spark: SparkSession, intake_dir: str, run_ts=None):
        self.spark = spark
        self.intake = Intake(spark, intake_dir)
        self._run_ts = run_ts

    @cached_property
    def run_ts(self):
        if self._run_ts is not None:
            return self._run_ts
        return following_run(self.intake.plan_fetches)

    # staging
    @cached_property
    def versions(self) -> DataFrame:
        """Staged plan versions, written once to the shared checkpoint folder:
        the detail layer reads them in several branches, and parsing the
        landed JSON is the costliest step of the chain."""
        checkpoint_root(self.spark)
        return staging.plan_versions(self.intake.plan_fetches).checkpoint()

    @cached_property
    def units_full(self) -> DataFrame:
        return staging.load_units_full(self.intake.unit_fetches)

    @cached_property
    def details(self) -> DataFrame:
        records = staging.valid_plan_records(self.intake.plan_fetches)
        return staging.load_plan_details(self.intake.plan_detail_responses, records).rows

    @cached_property
    def disciplines(self) -> DataFrame:
        return teaching.build_plan_disciplines(self.intake.plan_structure_responses)

    @cached_property
    def markup(self) -> DataFrame:
        return staging.load_markup(self.intake.markup_responses).rows.select(*staging.MARKUP_COLUMNS)

    @cached_property
    def assessments(self) -> DataFrame:
        return (staging.load_evaluation_tools(self.intake.assessment_pages).rows
                .select(*staging.ASSESSMENT_COLUMNS))

    # detail layer
    @cached_property
    def states(self) -> DataFrame:
        return detail.build_states(self.versions)

    @cached_property
    def plans(self) -> DataFrame:
        return detail.build_plans(self.details, self.run_ts)

    @cached_property
    def wps(self) -> DataFrame:
        return detail.build_work_programs(self.versions, self.units_full, self.states, self.run_ts)

    @cached_property
    def wp_up(self) -> DataFrame:
        return detail.build_wp_plan(self.versions)

    @cached_property
    def wp_up_counts(self) -> DataFrame:
        return detail.wp_plan_link_counts(self.versions)

    @cached_property
    def wp_editor(self) -> DataFrame:
        return detail.build_wp_editor(self.units_full)

    @cached_property
    def units(self) -> DataFrame:
        return detail.build_units(self.units_full, self.intake.plan_descriptions).rows

    @cached_property
    def editors(self) -> DataFrame:
        return detail.build_editors(self.units_full).rows

    # marts
    @cached_property
    def plan_workload(self) -> DataFrame:
        return marts.mart_plan_workload(self.plans)

    @cached_property
    def wp_status(self) -> DataFrame:
        return marts.mart_wp_status(self.wps, self.states)

    @cached_property
    def unit_wp_status(self) -> DataFrame:
        return marts.mart_unit_wp_status(self.wps, self.states, self.units, self.wp_editor)

    @cached_property
    def plan_wp_status(self) -> DataFrame:
        return marts.mart_plan_wp_status(self.plans, self.wp_up_counts, self.wps, self.states)


# -- staging ------------------------------------------------------------------

def load_work_programs(spark, intake_dir):
    """Plan versions: one row per plan id and payload never stored before."""
    return Layers(spark, intake_dir).versions


def load_practice(spark, intake_dir):
    """The staged internship table, over-width rows set aside."""
    return staging.load_practice(Intake(spark, intake_dir).practice_records).rows


def load_units_incremental(spark, intake_dir):
    """Unit listings appended run by run when their first program is new."""
    return staging.load_units_incremental(Intake(spark, intake_dir).unit_fetches)


def load_units_full(spark, intake_dir):
    """The latest run's unit-by-program listing."""
    return Layers(spark, intake_dir).units_full


def load_evaluation_tools(spark, intake_dir):
    """Assessments upserted by id, last arrival winning."""
    return Layers(spark, intake_dir).assessments


def load_plan_details(spark, intake_dir):
    """Plan details of staged plans above the id cut-off, first response kept."""
    return Layers(spark, intake_dir).details


def fetch_plan_details(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Every detail request of the staged plans, run by run until answered, with the landed response."""
    intake = Intake(spark, intake_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "plan-details"))
    records = staging.valid_plan_records(intake.plan_fetches)
    plan_ids = records.where(F.col("id") > staging.MIN_DETAIL_ID).select("id").distinct().checkpoint()
    return detail_fetch.fetch_plan_details(plan_ids, intake.plan_detail_responses, warehouse)


def fetch_assessment_pages(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Every page of the assessment endpoint that each run requests, with the landed response."""
    warehouse = Warehouse(spark, scratch_path(spark, "assessment-pages"))
    return page_fetch.fetch_assessment_pages(Intake(spark, intake_dir).assessment_pages, warehouse)


def fetch_responses(spark: SparkSession, intake_dir: str) -> DataFrame:
    """All requests of all runs, for plan details and for assessment pages, with their landed responses."""
    details, pages = fetch_plan_details(spark, intake_dir), fetch_assessment_pages(spark, intake_dir)
    return details.select("run_date", "path", "body").unionByName(pages.select("run_date", "path", "body"))


def load_wp_details(spark, intake_dir):
    """Distinct complete work-program rows of the staged plan arrays."""
    layers = Layers(spark, intake_dir)
    return staging.load_wp_details(layers.versions, layers.run_ts)


def load_markup(spark, intake_dir):
    """Markup upserted by program id, latest response winning."""
    return Layers(spark, intake_dir).markup


# -- detail layer -------------------------------------------------------------

def build_editors(spark, intake_dir):
    """Editor dimension: one row per editor id from the latest unit listing; over-wide tuples are set aside and conflicting tuples for one id stop the build."""
    return Layers(spark, intake_dir).editors


def build_states(spark, intake_dir):
    """Status dimension: the distinct status codes of all plan versions with their labels, numbered by code."""
    return Layers(spark, intake_dir).states


def build_units(spark, intake_dir):
    """Unit dimension: one row per unit with the faculty id of the programme descriptions naming it."""
    return Layers(spark, intake_dir).units


def build_plans(spark, intake_dir):
    """Plan rows: one per field of study of each stored plan detail, with year and degree level."""
    return Layers(spark, intake_dir).plans


def build_work_programs(spark, intake_dir):
    """Work-program rows of every plan version, with title and unit looked up by discipline code and the status id."""
    return Layers(spark, intake_dir).wps


def build_wp_editor(spark, intake_dir):
    """Program-to-editor links, one per editor entry of the latest unit listing."""
    return Layers(spark, intake_dir).wp_editor


def build_wp_plan(spark, intake_dir):
    """Program-to-field-of-study links: positional pairs within each plan version, crossed with every field of every version of the plan."""
    return Layers(spark, intake_dir).wp_up


# -- marts and reports --------------------------------------------------------

def mart_plan_workload(spark, intake_dir):
    """Plan workload mart: distinct plan rows with the degree level relabelled for the dashboard."""
    return Layers(spark, intake_dir).plan_workload


def mart_wp_status(spark, intake_dir):
    """Work-program status mart: each program row with its status code, time stamp and description."""
    return Layers(spark, intake_dir).wp_status


def mart_unit_wp_status(spark, intake_dir):
    """Unit-by-program mart: editor count per program row, state, unit and description flag."""
    return Layers(spark, intake_dir).unit_wp_status


def mart_plan_wp_status(spark, intake_dir):
    """Plan-by-state mart: distinct discipline codes and annotated program rows per field of study and state."""
    return Layers(spark, intake_dir).plan_wp_status


def report_state_counts(spark, intake_dir):
    """Dashboard count of plan-by-state mart rows per state name."""
    return reports.report_state_counts(Layers(spark, intake_dir).plan_wp_status)


def report_workload_check(spark, intake_dir):
    """Plans of 2023 whose workload is correct for their degree level, and those that are not."""
    return reports.report_workload_check(Layers(spark, intake_dir).plan_workload, year=2023)


def report_annotation_trend(spark, intake_dir):
    """Cumulative count and share of program rows with a filled description, per week."""
    return reports.report_annotation_trend(Layers(spark, intake_dir).wp_status, TREND_GRAIN)


def report_approval_trend(spark, intake_dir):
    """Cumulative count and share of program rows in approved status, per week."""
    return reports.report_approval_trend(Layers(spark, intake_dir).wp_status, TREND_GRAIN)


def report_unmarked_count(spark, intake_dir):
    """Distinct disciplines of 2022 plans whose markup lacks prerequisites or outcomes."""
    layers = Layers(spark, intake_dir)
    return reports.report_unmarked_count(layers.markup, layers.wp_up_counts, layers.plans, year=2022)


def report_markup_worklist(spark, intake_dir):
    """Discipline codes whose markup must be fetched again: empty markup in plans after 2021, programs in rework excluded."""
    layers = Layers(spark, intake_dir)
    program_states = detail.program_states(layers.versions, layers.states)
    return reports.report_markup_worklist(layers.markup, layers.wp_up_counts, layers.plans, program_states,
                                          layers.states, min_year=2021, exclude_state="RE")


def approved_plan_share(spark, intake_dir):
    """Share of the 2023 plans whose check status is approved."""
    return reports.approved_plan_share(Layers(spark, intake_dir).plans, year=2023)


def incorrect_workload_share(spark, intake_dir):
    """Count and share of 2023 plan rows whose workload is wrong for their degree level."""
    return reports.incorrect_workload_share(Layers(spark, intake_dir).plan_workload, year=2023)


def approval_share_by_degree(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Approved-plan share per year and degree level."""
    return reports.approval_share_by_degree(Layers(spark, intake_dir).plan_workload)


def workload_check_by_degree(spark, intake_dir):
    """Incorrect-workload count and share per year and degree level."""
    return reports.workload_check_by_degree(Layers(spark, intake_dir).plan_workload)


def approval_share_by_programme(spark, intake_dir):
    """Approved-plan share per educational programme and year."""
    layers = Layers(spark, intake_dir)
    return reports.approval_share_by_programme(layers.plans, layers.intake.plan_descriptions)


def metrics_by_faculty(spark, intake_dir):
    """Approved-plan and incorrect-workload shares of 2023 per faculty of the programme."""
    layers = Layers(spark, intake_dir)
    return reports.metrics_by_faculty(layers.plans, layers.plan_workload,
                                      layers.intake.plan_descriptions, year=2023)


def metrics_by_academic_year(spark, intake_dir):
    """Approved-plan and incorrect-workload shares for the academic year containing 1 September 2024 and the next."""
    layers = Layers(spark, intake_dir)
    return reports.metrics_by_academic_year(layers.plans, layers.plan_workload, as_of="2024-09-01")


def description_coverage(spark, intake_dir):
    """Per plan year, how many plans have a programme description (the source of unit faculty ids)."""
    layers = Layers(spark, intake_dir)
    return reports.description_coverage(layers.plans, layers.intake.plan_descriptions)


# -- histories and change feeds ----------------------------------------------

def plan_version_history(spark, intake_dir):
    """Type 2 history of plan payloads over the fetches."""
    return history.plan_version_history(Intake(spark, intake_dir).plan_fetches)


def wp_status_history(spark, intake_dir):
    """Type 2 history of each work program's status over the fetch runs."""
    return history.wp_status_history(Intake(spark, intake_dir).plan_fetches)


def editor_history(spark, intake_dir):
    """Type 2 history of editor attributes over the fetch runs."""
    return history.editor_history(Intake(spark, intake_dir).unit_fetches)


def status_transitions(spark, intake_dir):
    """How often programs moved from one status to another between consecutive runs."""
    return history.status_transitions(Intake(spark, intake_dir).plan_fetches)


def plan_program_changes(spark, intake_dir):
    """Programs added to or removed from each plan since its previous run."""
    return history.plan_program_changes(Intake(spark, intake_dir).plan_fetches)


def unit_program_changes(spark, intake_dir):
    """Programs that joined or left each unit's listing since its previous run."""
    return history.unit_program_changes(Intake(spark, intake_dir).unit_fetches)


# -- audits -------------------------------------------------------------------

def duplicate_landings(spark, intake_dir):
    """Rows, distinct rows and exact repeats of each intake table."""
    intake = Intake(spark, intake_dir)
    return audits.duplicate_landings({name: getattr(intake, name) for name in INTAKE_TABLES if name != "plan_structure_responses"})


def late_landings(spark, intake_dir):
    """Per fetch run, plan records that landed over an hour late and the worst delay."""
    return audits.late_landings(Intake(spark, intake_dir).plan_fetches)


def failed_requests(spark, intake_dir):
    """Failed plan-detail and markup requests per endpoint, run and HTTP status."""
    intake = Intake(spark, intake_dir)
    return audits.failed_requests(intake.plan_detail_responses, intake.markup_responses)


def detail_response_validation(spark, intake_dir):
    """Successful plan-detail responses that cannot be stored as they are, with the first problem found."""
    return audits.detail_response_validation(Intake(spark, intake_dir).plan_detail_responses)


def quarantine_malformed_json(spark, intake_dir):
    """Every landed JSON value that does not parse, with its table, column and fetch time."""
    i = Intake(spark, intake_dir)
    return audits.quarantine_malformed_json(i.plan_fetches, i.unit_fetches, i.assessment_pages,
                                            i.plan_detail_responses, i.markup_responses)


def practice_width_violations(spark, intake_dir):
    """Practice records whose values exceed the staged table's column widths."""
    return audits.practice_width_violations(Intake(spark, intake_dir).practice_records)


def constraint_violations(spark, intake_dir):
    """Rows that break the warehouse's unique and width rules before the detail layer."""
    layers = Layers(spark, intake_dir)
    return audits.constraint_violations(layers.intake.unit_fetches, layers.plans, layers.versions)


def editor_conflicts(spark, intake_dir):
    """Editor ids seen with more than one attribute tuple, and when."""
    return audits.editor_conflicts(Intake(spark, intake_dir).unit_fetches)


def unit_title_conflicts(spark, intake_dir):
    """Units that arrived under more than one title."""
    return audits.unit_title_conflicts(Intake(spark, intake_dir).unit_fetches)


def shared_discipline_codes(spark, intake_dir):
    """Discipline codes carried by more than one work program (the cause of fan-out in code lookups)."""
    return audits.shared_discipline_codes(Intake(spark, intake_dir).plan_fetches)


def orphan_program_references(spark, intake_dir):
    """Assessments and markup that point at programs no plan or unit listing ever named."""
    layers = Layers(spark, intake_dir)
    return audits.orphan_program_references(layers.assessments, layers.markup,
                                            layers.intake.plan_fetches, layers.intake.unit_fetches)


def latest_plan_snapshot(spark, intake_dir):
    """The latest valid record of every plan with the sizes of its nested arrays."""
    return audits.latest_plan_snapshot(Intake(spark, intake_dir).plan_fetches)


def assessments_by_wp(spark, intake_dir):
    """Per program: assessments, checkpoints and the sum of maximum points."""
    return audits.assessments_by_wp(Layers(spark, intake_dir).assessments)


def wp_in_several_states(spark, intake_dir):
    """Programs that the detail layer places in more than one state at once."""
    return audits.wp_in_several_states(Layers(spark, intake_dir).wps)


# -- analyses -----------------------------------------------------------------

def approx_state_counts(spark, intake_dir):
    """The plan-by-state mart with sketched distinct-code counts, for very large inputs."""
    layers = Layers(spark, intake_dir)
    return insights.approx_state_counts(layers.plans, layers.wp_up_counts, layers.wps, layers.states)


def approx_unmarked_count(spark, intake_dir):
    """Sketched count of distinct 2022 disciplines with empty markup."""
    layers = Layers(spark, intake_dir)
    return insights.approx_unmarked_count(layers.markup, layers.wp_up_counts, layers.plans, year=2022)


def approx_editors_per_unit(spark, intake_dir):
    """Sketched number of distinct editors per unit over all runs."""
    return insights.approx_editors_per_unit(Intake(spark, intake_dir).unit_fetches)


def annotation_history_trend(spark, intake_dir):
    """Annotation trend over the real staging times of program versions, per week."""
    return insights.annotation_history_trend(Layers(spark, intake_dir).versions, TREND_GRAIN)


def approval_history_trend(spark, intake_dir):
    """Approval trend over the real staging times of program versions, per week."""
    return insights.approval_history_trend(Layers(spark, intake_dir).versions, TREND_GRAIN)


def annotation_trend_by_unit(spark, intake_dir):
    """Annotation trend over staging times per structural unit, per week."""
    layers = Layers(spark, intake_dir)
    return insights.annotation_trend_by_unit(layers.versions, layers.units_full, TREND_GRAIN)


def approval_trend_by_unit(spark, intake_dir):
    """Approval trend over staging times per structural unit, per week."""
    layers = Layers(spark, intake_dir)
    return insights.approval_trend_by_unit(layers.versions, layers.units_full, TREND_GRAIN)


def trends_by_slice(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Annotation and approval trends per programme and year, degree level, editor and academic year, per week."""
    layers = Layers(spark, intake_dir)
    return insights.trends_by_slice(layers.versions, layers.wp_editor, layers.intake.plan_descriptions, TREND_GRAIN)


def editor_program_shares(spark, intake_dir):
    """Per editor: linked programs and how many are annotated and approved."""
    layers = Layers(spark, intake_dir)
    return insights.editor_program_shares(layers.wp_editor, layers.wps, layers.states)


def prerequisite_closure(spark, intake_dir):
    """Transitive prerequisite relation between programs with the shortest chain length."""
    return insights.prerequisite_closure(Layers(spark, intake_dir).markup)


def plan_detail_drift(spark, intake_dir):
    """Stored plan details that later responses contradict."""
    layers = Layers(spark, intake_dir)
    return audits.plan_detail_drift(layers.intake.plan_detail_responses, layers.details)


def markup_history(spark, intake_dir):
    """Type 2 history of each program's prerequisites and outcomes."""
    return history.markup_history(Intake(spark, intake_dir).markup_responses)


def metrics_by_programme(spark, intake_dir):
    """Approved-plan and incorrect-workload shares per educational programme and year."""
    layers = Layers(spark, intake_dir)
    return reports.metrics_by_programme(layers.plans, layers.plan_workload, layers.intake.plan_descriptions)


def metrics_by_unit(spark, intake_dir):
    """Approved-plan and incorrect-workload shares per structural unit of the plans' programs."""
    layers = Layers(spark, intake_dir)
    return reports.metrics_by_unit(layers.plans, layers.plan_workload, layers.wp_up_counts, layers.wps)


# -- what plans teach ----------------------------------------------------------

def build_plan_disciplines(spark: SparkSession, intake_dir: str) -> DataFrame:
    """What each plan teaches, in which semesters and for how many credits."""
    return Layers(spark, intake_dir).disciplines


def plan_prerequisite_gaps(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Knowledge that a plan's programs require but that it never teaches, or too late."""
    layers = Layers(spark, intake_dir)
    return teaching.plan_prerequisite_gaps(layers.disciplines, layers.markup)


def plan_workload_diagnosis(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Whether each plan's workload is wrong as declared, in its slots, or both."""
    layers = Layers(spark, intake_dir)
    return teaching.plan_workload_diagnosis(layers.details, layers.disciplines)


def program_readiness(spark: SparkSession, intake_dir: str) -> DataFrame:
    """What each program taught in the 2024 plans still lacks, and its editors."""
    layers = Layers(spark, intake_dir)
    return teaching.program_readiness(layers.intake.plan_fetches, layers.assessments, layers.markup, layers.wp_editor, year=2024)


def dashboard_by_run(spark: SparkSession, intake_dir: str) -> DataFrame:
    """The dashboard's four metrics for 2023 as they stood after each fetch run."""
    intake = Intake(spark, intake_dir)
    return replay.dashboard_by_run(intake.plan_fetches, intake.plan_detail_responses, year=2023)


def load_reconciliation(spark: SparkSession, intake_dir: str) -> DataFrame:
    """What became of every landed plan, unit and plan-detail row, per run."""
    layers = Layers(spark, intake_dir)
    return audits.load_reconciliation(layers.intake.plan_fetches, layers.intake.unit_fetches, layers.intake.plan_detail_responses,
                                      layers.versions, staging.load_units_incremental(layers.intake.unit_fetches), layers.details)


# -- changes and what was known ------------------------------------------------

def plan_version_changes(spark: SparkSession, intake_dir: str) -> DataFrame:
    """What changed between consecutive versions of each plan, with old and new values."""
    return history.plan_version_changes(Intake(spark, intake_dir).plan_fetches)


def plan_history_as_known(spark: SparkSession, intake_dir: str) -> DataFrame:
    """The history of plans with the landing days on which each interval was known."""
    warehouse = Warehouse(spark, scratch_path(spark, "known-history"))
    known_history.extend_known_history(Intake(spark, intake_dir).plan_fetches, warehouse)
    return known_history.known_history(warehouse)
