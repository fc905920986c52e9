"""Analyses beyond the dashboard: approximate counts at scale, trends over
real staging times, editor shares and the prerequisite graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.operators.graph import transitive_closure
from currant.operators.trends import cumulative_counts, cumulative_share, filled
from currant.plans.detail import unit_programs
from currant.plans.marts import description_flag, link_multiplicity
from currant.plans.reports import APPROVED_CODE, _markup_in_years
from currant.plans.staging import AP, version_programs

# Sketch size for approximate distinct counts: 2^14 registers keep the
# relative error near 0.8%, and small sets stay exact in the sketch's list mode.
SKETCH_LG_K = 14


def approx_state_counts(plans: DataFrame, wp_up: DataFrame, wps: DataFrame,
                        states: DataFrame) -> DataFrame:
    """The plan-by-state mart with an approximate distinct-code count.

    Codes are sketched per (program, state) once; the sketches are merged per
    (field of study, state) after the join, so no code list is shuffled.
    """
    plan_n = plans.groupBy(F.col("app_isu_id").alias("up_id")).agg(F.count("*").alias("_pn"))
    link_n = link_multiplicity(wp_up)
    weights = link_n.join(plan_n, "up_id").select("wp_id", "up_id", (F.col("_ln") * F.col("_pn")).alias("_w"))
    st = states.select(F.col("id").alias("_sid"), "state_name")
    progs = (wps.join(st, wps.wp_status == st._sid)
             .groupBy("wp_id", "state_name")
             .agg(F.sum(description_flag()).alias("_flags"),
                  F.hll_sketch_agg("discipline_code", SKETCH_LG_K).alias("_sk")))
    return (weights.join(progs, "wp_id")
            .groupBy("up_id", "state_name")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("approx_state_count"),
                 F.sum(F.col("_w") * F.col("_flags")).cast("int").alias("annotated")))


def approx_unmarked_count(markup: DataFrame, wp_up: DataFrame, plans: DataFrame, year: int = 2022) -> DataFrame:
    rows = _markup_in_years(markup, wp_up, plans, F.col("year") == year)
    return rows.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("discipline_code", SKETCH_LG_K)),
                               F.lit(0)).cast("bigint").alias("count"))


def approx_editors_per_unit(unit_fetches: DataFrame) -> DataFrame:
    """Approximate distinct editors per unit over all runs.  The sketch
    aggregates partially on the map side, so the largest unit never gathers
    its raw editor ids in one task."""
    ok = unit_fetches.where(F.col("wp_list").isNotNull() & J.is_valid_json("wp_list"))
    ids = (unit_programs(ok).select("fak_id", F.explode("p.editors").alias("e"))
           .select("fak_id", J.as_integer("e.id").alias("editor_id")))
    return (ids.where(F.col("editor_id").isNotNull())
            .groupBy("fak_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("editor_id", SKETCH_LG_K)).alias("editors")))


def program_version_rows(versions: DataFrame) -> DataFrame:
    """Distinct (program, version time, description, status) of every staged
    version, for programs with an integer id and a status."""
    return (version_programs(versions)
            .where(F.col("wp_id").isNotNull() & F.col("status").isNotNull())
            .select("wp_id", "update_ts", "description", "status").distinct())


def annotation_history_trend(versions: DataFrame, grain: str) -> DataFrame:
    return cumulative_share(program_version_rows(versions), "update_ts", filled("description"), grain)


def approval_history_trend(versions: DataFrame, grain: str) -> DataFrame:
    return cumulative_share(program_version_rows(versions), "update_ts",
                            F.col("status") == APPROVED_CODE, grain)


def _by_unit(versions: DataFrame, units: DataFrame) -> DataFrame:
    rows = program_version_rows(versions)
    listed = (unit_programs(units).select(J.as_integer("p.id").alias("wp_id"), F.col("fak_id").alias("unit_id"))
              .where(F.col("wp_id").isNotNull()).distinct())
    return rows.join(listed, "wp_id", "left")


def annotation_trend_by_unit(versions: DataFrame, units: DataFrame, grain: str) -> DataFrame:
    return cumulative_share(_by_unit(versions, units), "update_ts", filled("description"), grain, by=["unit_id"])


def approval_trend_by_unit(versions: DataFrame, units: DataFrame, grain: str) -> DataFrame:
    return cumulative_share(_by_unit(versions, units), "update_ts", F.col("status") == APPROVED_CODE,
                            grain, by=["unit_id"])


def _slices(*named: tuple[Column, Column, Column]) -> Column:
    """One row for each (slice, value, year) whose slice name isn't NULL."""
    each = F.array(*[F.struct(name.alias("slice"), value.cast("string").alias("value"), year.cast("int").alias("year"))
                     for name, value, year in named])
    return F.inline(F.filter(each, lambda s: s["slice"].isNotNull()))


def trends_by_slice(versions: DataFrame, wp_editor: DataFrame, plan_descriptions: DataFrame, grain: str,
                    years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Annotation and approval trends per programme and year, degree level, editor and academic year.

    A program version belongs to the fields of study of all plan versions that
    list it, and counts once in each slice value.  Without a field, description
    or editor it counts under the value NULL; ``years`` are the first years of
    the academic years reported, and other years aren't in that slice.
    """
    row = ["wp_id", "update_ts", "description", "status"]
    none = F.lit(None)
    fields = F.coalesce(J.elements(AP, J.FIELDS_OF_STUDY), F.array())
    listed = version_programs(versions.withColumn("fields", fields), "fields").where("wp_id is not null and status is not null")

    per_field = (listed.select(*row, F.explode("fields").alias("f"))
                 .select(*row, J.as_integer("f.ap_isu_id").alias("ap_isu_id"), J.as_int("f.year").alias("field_year"),
                         F.col("f.qualification").alias("qualification")).distinct())
    programmes = plan_descriptions.select(F.col("id").alias("ap_isu_id"), "edu_program_id").distinct()
    year = F.col("field_year")
    by_field = per_field.join(programmes, "ap_isu_id", "left").select(*row, _slices(
        (F.lit("programme"), F.col("edu_program_id"), year), (F.lit("degree"), F.col("qualification"), none),
        (F.when(year.isin(*years), "academic_year"), F.concat_ws("/", year, year + 1), none)))

    editors = wp_editor.where("editor_id is not null").distinct()
    bare = ~F.col("has_fields")
    by_program = (listed.groupBy(*row).agg(F.max(F.size("fields") > 0).alias("has_fields"))
                  .join(editors, "wp_id", "left").select(*row, _slices(
                      (F.lit("editor"), F.col("editor_id"), none), (F.when(bare, "programme"), none, none), (F.when(bare, "degree"), none, none))))

    share = lambda c: (F.col(c) / F.col("total")).cast("double")
    matched = {"annotated": filled("description"), "approved": F.col("status") == APPROVED_CODE}
    return (cumulative_counts(by_field.unionByName(by_program).distinct(), "update_ts", matched, grain, by=["slice", "value", "year"])
            .select("slice", "value", "year", "time_interval", "total", "annotated", share("annotated").alias("annotation_share"),
                    "approved", share("approved").alias("approval_share")))


def editor_program_shares(wp_editor: DataFrame, wps: DataFrame, states: DataFrame) -> DataFrame:
    """Per editor: linked programs, and how many are annotated and approved."""
    ac = states.where(F.col("cop_state") == APPROVED_CODE).select(F.col("id").alias("_ac"))
    flags = (wps.join(ac, wps.wp_status == ac._ac, "left")
             .groupBy("wp_id")
             .agg(F.max(filled("wp_description")).alias("_ann"), F.max(F.col("_ac").isNotNull()).alias("_appr")))
    links = wp_editor.where(F.col("editor_id").isNotNull()).select("editor_id", "wp_id").distinct()
    per = links.join(flags, "wp_id")
    return (per.groupBy("editor_id")
            .agg(F.count(F.lit(1)).alias("programs"), F.count_if("_ann").alias("annotated"),
                 F.count_if("_appr").alias("approved"))
            .select("editor_id", "programs", "annotated",
                    (F.col("annotated") / F.col("programs")).cast("double").alias("annotation_share"),
                    "approved", (F.col("approved") / F.col("programs")).cast("double").alias("approval_share")))


def requirement_edges(markup: DataFrame) -> DataFrame:
    """Program A directly requires B (A != B) when an item A lists as a
    prerequisite is an outcome of B."""
    def items(col: str) -> DataFrame:
        return (markup.select("id", F.explode(J.elements(F.col(col), J.MARKUP_ITEMS)).alias("e"))
                .select("id", J.as_integer("e.item.id").alias("item"))
                .where(F.col("item").isNotNull()).distinct())
    needs = items("prerequisites").withColumnRenamed("id", "src")
    gives = items("outcomes").withColumnRenamed("id", "dst")
    return (needs.join(gives, "item").where(F.col("src") != F.col("dst"))
            .select("src", "dst").distinct())


def prerequisite_closure(markup: DataFrame) -> DataFrame:
    return (transitive_closure(requirement_edges(markup))
            .select(F.col("src").alias("wp_id"), F.col("dst").alias("required_wp_id"), "steps"))
