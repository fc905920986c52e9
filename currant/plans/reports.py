"""Dashboard reports and the metrics the dashboard specification asks for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.operators.trends import cumulative_share, filled

CORRECT = "Корректно"
INCORRECT = "Некорректно"
APPROVED_CODE = "AC"
APPROVED_PLAN = "verified"


def workload_correct(lab: str = "laboriousness", qual: str = "qualification") -> Column:
    """Bachelor plans need 240 credits and master plans 120; NULL is not correct."""
    c = (((F.col(lab) == 240) & (F.col(qual) == "бакалавриат"))
         | ((F.col(lab) == 120) & (F.col(qual) == "магистратура")))
    return F.coalesce(c, F.lit(False))


def report_state_counts(plan_wp_status: DataFrame) -> DataFrame:
    return plan_wp_status.groupBy("state_name").count().orderBy(F.col("state_name").asc_nulls_last())


def report_workload_check(plan_workload: DataFrame, year: int = 2023) -> DataFrame:
    label = F.when(workload_correct(), F.lit(CORRECT)).otherwise(F.lit(INCORRECT))
    return (plan_workload.where(F.col("year") == year)
            .groupBy(label.alias("laboriousness_status")).count())


def report_annotation_trend(wp_status: DataFrame, grain: str) -> DataFrame:
    return cumulative_share(wp_status, "update_ts", filled("wp_description"), grain)


def report_approval_trend(wp_status: DataFrame, grain: str) -> DataFrame:
    return cumulative_share(wp_status, "update_ts", F.col("cop_state") == APPROVED_CODE, grain)


def empty_markup(markup: DataFrame) -> DataFrame:
    """Markup rows whose prerequisites or outcomes are an empty JSON array."""
    return markup.where(F.coalesce((F.col("prerequisites") == "[]") | (F.col("outcomes") == "[]"),
                                   F.lit(False)))


def _markup_in_years(markup: DataFrame, wp_up: DataFrame, plans: DataFrame, years: Column) -> DataFrame:
    plan_ids = plans.where(years).select(F.col("app_isu_id").alias("up_id")).distinct()
    wp_ids = wp_up.join(plan_ids, "up_id", "left_semi").select(F.col("wp_id").alias("id")).distinct()
    return empty_markup(markup).join(wp_ids, "id", "left_semi")


def report_unmarked_count(markup: DataFrame, wp_up: DataFrame, plans: DataFrame,
                          year: int = 2022) -> DataFrame:
    rows = _markup_in_years(markup, wp_up, plans, F.col("year") == year)
    return rows.agg(F.count_distinct("discipline_code").alias("count"))


def report_markup_worklist(markup: DataFrame, wp_up: DataFrame, plans: DataFrame, wps: DataFrame,
                           states: DataFrame, min_year: int = 2021,
                           exclude_state: str = "RE") -> DataFrame:
    """Discipline codes to re-fetch, newest first.

    ``id NOT IN (programs in the excluded state)`` keeps SQL semantics (a NULL
    in the set empties the result) without a broadcast nested-loop join: an
    anti join on the non-NULL ids plus one global "set holds a NULL" flag.
    """
    rows = _markup_in_years(markup, wp_up, plans, F.col("year") > min_year)
    excluded_ids = states.where(F.col("cop_state") == exclude_state).select(F.col("id").alias("wp_status"))
    excluded = wps.join(excluded_ids, "wp_status", "left_semi").select("wp_id")
    has_null = excluded.select(F.coalesce(F.max(F.col("wp_id").isNull()), F.lit(False))).scalar()
    kept = (rows.where(F.col("id").isNotNull())
            .join(excluded.where(F.col("wp_id").isNotNull()).select(F.col("wp_id").alias("id")).distinct(),
                  "id", "left_anti")
            .where(~has_null))
    return (kept.select("discipline_code").distinct()
            .orderBy(F.col("discipline_code").desc_nulls_first()))


def share(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def approved_plan_share(plans: DataFrame, year: int = 2023, approved_value: str = APPROVED_PLAN) -> DataFrame:
    rows = plans.where(F.col("year") == year).where(F.col("app_isu_id").isNotNull())
    per_plan = rows.groupBy("app_isu_id").agg(
        F.max(F.coalesce(F.col("on_check") == approved_value, F.lit(False))).alias("_ok"))
    return (per_plan.agg(F.count("*").alias("plans"), F.count_if("_ok").alias("approved"))
            .select(F.col("plans").cast("bigint"), F.col("approved").cast("bigint"),
                    share("approved", "plans").alias("share")))


def incorrect_workload_share(plan_workload: DataFrame, year: int = 2023) -> DataFrame:
    rows = plan_workload.where(F.col("year") == year)
    return (rows.agg(F.count("*").alias("total"), F.count_if(~workload_correct()).alias("incorrect"))
            .select(F.col("total").cast("bigint"), F.col("incorrect").cast("bigint"),
                    share("incorrect", "total").alias("share")))


def workload_check_by_degree(plan_workload: DataFrame) -> DataFrame:
    return (plan_workload.groupBy("year", "qualification")
            .agg(F.count("*").alias("total"), F.count_if(~workload_correct()).alias("incorrect"))
            .select("year", "qualification", "total", "incorrect",
                    share("incorrect", "total").alias("share")))


def approval_share_by_degree(plan_workload: DataFrame, approved_value: str = APPROVED_PLAN) -> DataFrame:
    """Per year and degree level: distinct plans, and those with an approved row there."""
    approved = F.when(F.col("on_check") == approved_value, F.col("app_isu_id"))
    return (plan_workload.groupBy("year", "qualification")
            .agg(F.count_distinct("app_isu_id").alias("plans"), F.count_distinct(approved).alias("approved"))
            .select("year", "qualification", "plans", "approved", share("approved", "plans").alias("share")))


def approval_share_by_programme(plans: DataFrame, plan_descriptions: DataFrame,
                                approved_value: str = APPROVED_PLAN) -> DataFrame:
    d = plan_descriptions.select(F.col("id").alias("_did"), "edu_program_id")
    rows = plans.join(d, plans.app_isu_id == d._did, "left")
    per_plan = (rows.where(F.col("app_isu_id").isNotNull())
                .groupBy("edu_program_id", "year", "app_isu_id")
                .agg(F.max(F.coalesce(F.col("on_check") == approved_value, F.lit(False))).alias("_ok")))
    return (per_plan.groupBy("edu_program_id", "year")
            .agg(F.count("*").alias("plans"), F.count_if("_ok").alias("approved"))
            .select("edu_program_id", "year", "plans", "approved", share("approved", "plans").alias("share")))


def plan_metrics(plans: DataFrame, plan_workload: DataFrame, by: list[str],
                 attach: DataFrame | None = None, approved_value: str = APPROVED_PLAN) -> DataFrame:
    """Approved-plan share and incorrect-workload share per slice.

    ``by`` names the slice columns: columns of the plan rows themselves (year,
    degree level) or of ``attach``, a table keyed by ``app_isu_id`` that is
    left-joined to both inputs (faculty, programme).  Plans count once per
    slice (approved when any of their rows there is approved); workload counts
    mart rows.  A slice present in only one input gets zeros for the other,
    and a share is NULL when its total is 0.
    """
    def sliced(df: DataFrame) -> DataFrame:
        if attach is None:
            return df
        a = attach.withColumnRenamed("app_isu_id", "_aid")
        return df.join(a, df.app_isu_id == a._aid, "left").drop("_aid")

    per_plan = (sliced(plans).where(F.col("app_isu_id").isNotNull()).groupBy(*by, "app_isu_id")
                .agg(F.max(F.coalesce(F.col("on_check") == approved_value, F.lit(False))).alias("_ok")))
    approval = per_plan.groupBy(*by).agg(F.count("*").alias("plans"), F.count_if("_ok").alias("approved"))
    workload = sliced(plan_workload).groupBy(*by).agg(
        F.count("*").alias("workload_rows"), F.count_if(~workload_correct()).alias("incorrect_rows"))
    a = approval.select(*[F.col(c).alias(f"_a_{c}") for c in by], "plans", "approved")
    w = workload.select(*[F.col(c).alias(f"_w_{c}") for c in by], "workload_rows", "incorrect_rows")
    on = F.lit(True)
    for c in by:
        on = on & F.col(f"_a_{c}").eqNullSafe(F.col(f"_w_{c}"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (a.join(w, on, "full")
            .select(*[F.coalesce(f"_a_{c}", f"_w_{c}").alias(c) for c in by],
                    z("plans").alias("plans"), z("approved").alias("approved"),
                    z("workload_rows").alias("workload_rows"), z("incorrect_rows").alias("incorrect_rows"))
            .select(*by, "plans", "approved", share("approved", "plans").alias("approved_share"),
                    "workload_rows", "incorrect_rows",
                    share("incorrect_rows", "workload_rows").alias("incorrect_share")))


def metrics_by_unit(plans: DataFrame, plan_workload: DataFrame, wp_up: DataFrame, wps: DataFrame,
                    approved_value: str = APPROVED_PLAN) -> DataFrame:
    """Approved-plan share and incorrect-workload share per structural unit of
    the plan's programs.  A field of study belongs to every unit that lists
    one of its linked programs (deduplicated after the bridge join), so a plan
    counts once in each of its units; fields whose programs have no unit form
    the NULL unit only when none of their programs has one."""
    links = wp_up.select("wp_id", F.col("up_id").alias("app_isu_id")).distinct()
    units = wps.select("wp_id", "unit_id").distinct()
    attach = links.join(units, "wp_id").groupBy("app_isu_id").agg(F.collect_set("unit_id").alias("units"))
    # Every metric reads the fields' units, so they are written once.
    attach = attach.select("app_isu_id", F.explode_outer("units").alias("unit_id")).checkpoint()
    return plan_metrics(plans, plan_workload, ["unit_id"], attach=attach, approved_value=approved_value)


def _faculty(plan_descriptions: DataFrame) -> DataFrame:
    return plan_descriptions.select(
        F.col("id").alias("app_isu_id"),
        F.lower(F.regexp_replace("faculty_name", r"(?U)^\s+|\s+$", "")).alias("faculty"))


def metrics_by_faculty(plans: DataFrame, plan_workload: DataFrame, plan_descriptions: DataFrame,
                       year: int = 2023, approved_value: str = APPROVED_PLAN) -> DataFrame:
    """Approved-plan share and incorrect-workload share for one year per faculty
    (faculty names trimmed and lower-cased, so case and spacing do not split one)."""
    return plan_metrics(plans.where(F.col("year") == year), plan_workload.where(F.col("year") == year),
                        ["faculty"], attach=_faculty(plan_descriptions), approved_value=approved_value)


def metrics_by_programme(plans: DataFrame, plan_workload: DataFrame, plan_descriptions: DataFrame,
                         approved_value: str = APPROVED_PLAN) -> DataFrame:
    """Approved-plan share and incorrect-workload share per educational programme and year."""
    programmes = plan_descriptions.select(F.col("id").alias("app_isu_id"), "edu_program_id")
    return plan_metrics(plans, plan_workload, ["edu_program_id", "year"], attach=programmes,
                        approved_value=approved_value)


def metrics_by_academic_year(plans: DataFrame, plan_workload: DataFrame, as_of: str = "2024-09-01",
                             approved_value: str = APPROVED_PLAN) -> DataFrame:
    """Approved-plan and incorrect-workload shares for the academic year that
    contains ``as_of`` and the one after it (years start on 1 September)."""
    import datetime as dt
    d = dt.date.fromisoformat(as_of)
    current = d.year if (d.month, d.day) >= (9, 1) else d.year - 1
    years = [current, current + 1]
    spark = plans.sparkSession
    frame = spark.createDataFrame([(y, f"{y}/{y + 1}") for y in years], "year int, academic_year string")
    p = plans.where(F.col("year").isin(years) & F.col("app_isu_id").isNotNull())
    per_plan = p.groupBy("year", "app_isu_id").agg(
        F.max(F.coalesce(F.col("on_check") == approved_value, F.lit(False))).alias("_ok"))
    approval = per_plan.groupBy("year").agg(F.count("*").alias("plans"), F.count_if("_ok").alias("approved"))
    workload = (plan_workload.where(F.col("year").isin(years)).groupBy("year")
                .agg(F.count("*").alias("workload_rows"), F.count_if(~workload_correct()).alias("incorrect_rows")))
    out = frame.join(F.broadcast(approval), "year", "left").join(F.broadcast(workload), "year", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (out.select("academic_year", z("plans").alias("plans"), z("approved").alias("approved"),
                       z("workload_rows").alias("workload_rows"), z("incorrect_rows").alias("incorrect_rows"))
            .select("academic_year", "plans", "approved", share("approved", "plans").alias("approved_share"),
                    "workload_rows", "incorrect_rows", share("incorrect_rows", "workload_rows").alias("incorrect_share"))
            .orderBy("academic_year"))


def description_coverage(plans: DataFrame, plan_descriptions: DataFrame) -> DataFrame:
    ids = plans.where(F.col("app_isu_id").isNotNull()).select("year", "app_isu_id").distinct()
    desc = plan_descriptions.select(F.col("id").alias("app_isu_id"), F.lit(True).alias("_d")).distinct()
    rows = ids.join(desc, "app_isu_id", "left")
    return (rows.groupBy("year").agg(F.count("*").alias("plans"), F.count_if(F.col("_d").isNotNull()).alias("described"))
            .select("year", "plans", "described", share("described", "plans").alias("share")))
