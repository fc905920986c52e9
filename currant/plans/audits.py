"""Data-quality audits of the landed intake and of rows bound for the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.operators.quality import unique_violations, width_violations
from currant.plans.common import run_date
from currant.plans.detail import EDITOR_FIELDS, EDITOR_WIDTHS, UNIT_TITLE_WIDTH, editor_tuples, state_codes
from currant.plans.history import editor_observations, program_elements
from currant.plans.staging import AP, PRACTICE_WIDTHS, WP, described_plans, plan_records, valid_plan_records
from currant.plans.teaching import latest_per_plan

MAX_DELAY_SECONDS = 3600


def row_digest(df: DataFrame) -> Column:
    """A 256-bit digest of a whole row.  Each value is rendered as text with
    its length in front (NULL as a marker of its own), so the rendering of
    distinct rows differs and equal rows, NULLs included, share a digest."""
    parts = [F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"),
                                 F.col(c).cast("string")), F.lit("~")) for c in df.columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def duplicate_landings(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats of each intake table.

    Rows are compared through a digest of all their columns, so the shuffle
    carries 32-byte digests with map-side partial counts instead of whole
    rows of JSON text; the seven one-row results are unioned.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(row_digest(df).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    return reduce(DataFrame.unionByName, parts)


def fates(source: str, rows: DataFrame, rejected: Column, columns: list[str], stored: DataFrame) -> DataFrame:
    """What became of one source's landed rows in each run.

    Of the distinct rows, those with ``rejected`` were set aside, and one stands
    behind each row of ``stored``, whose ``update_ts`` is the fetch time of its
    origin.  All others were known already.  Repeats are found by digest."""
    per_row = (rows.groupBy(run_date(F.col("fetch_ts")).alias("run_date"), row_digest(rows.select(*columns)).alias("_d"))
               .agg(F.count("*").alias("n"), F.max(rejected).alias("rejected")))
    landed = per_row.groupBy("run_date").agg(F.sum("n").alias("landed"), F.count("*").alias("different"), F.count_if("rejected").alias("rejected"))
    kept = stored.groupBy(run_date(F.col("update_ts")).alias("run_date")).agg(F.count("*").alias("stored"))
    return (landed.join(kept, "run_date", "left").withColumn("stored", F.coalesce("stored", F.lit(0)))
            .select(F.lit(source).alias("source"), "run_date", "landed", (F.col("landed") - F.col("different")).alias("repeated"), "rejected", "stored",
                    (F.col("different") - F.col("rejected") - F.col("stored")).alias("known")))


def load_reconciliation(plan_fetches: DataFrame, unit_fetches: DataFrame, plan_detail_responses: DataFrame,
                        versions: DataFrame, unit_listings: DataFrame, details: DataFrame) -> DataFrame:
    """Accounts for every landed plan, unit and plan-detail row, run by run:
    repeated, rejected, stored or already known.

    The last three tables are what the staging loads stored of the first three."""
    responses = described_plans(plan_detail_responses, versions)
    return (fates("plans", plan_records(plan_fetches), ~F.col("valid"), plan_fetches.columns, versions)
            .unionByName(fates("units", unit_fetches, F.col("position").isNull(), unit_fetches.columns, unit_listings))
            .unionByName(fates("plan_details", responses, ~F.col("usable"), plan_detail_responses.columns, details)))


def late_landings(plan_fetches: DataFrame, max_delay: int = MAX_DELAY_SECONDS) -> DataFrame:
    """Per fetch run: rows, rows landed more than ``max_delay`` seconds after
    their fetch, and the worst delay in whole seconds (rounded down)."""
    micros = F.timestamp_diff("MICROSECOND", F.col("fetch_ts"), F.col("received_ts"))
    return (plan_fetches.select(run_date(F.col("fetch_ts")).alias("run_date"), micros.alias("_us"))
            .groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_us") > max_delay * 1_000_000).alias("late_rows"),
                 F.floor(F.max("_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds")))


def failed_requests(plan_detail_responses: DataFrame, markup_responses: DataFrame) -> DataFrame:
    """Requests that did not succeed per endpoint, run and HTTP status."""
    def failed(df: DataFrame, source: str) -> DataFrame:
        return (df.where(F.col("status_code") != 200)
                .select(F.lit(source).alias("source"), run_date(F.col("fetch_ts")).alias("run_date"),
                        "status_code"))
    both = failed(plan_detail_responses, "plan_detail").unionByName(failed(markup_responses, "markup"))
    return both.groupBy("source", "run_date", "status_code").agg(F.count(F.lit(1)).alias("requests"))


def detail_response_validation(plan_detail_responses: DataFrame) -> DataFrame:
    """Successful plan-detail responses that cannot be stored as they are,
    each with the first problem found."""
    ok = plan_detail_responses.where(F.col("status_code") == 200)
    f = F.from_json("body", J.PLAN_DETAIL)
    valid = F.coalesce(J.is_valid_json("body") & J.is_json_object("body"), F.lit(False))
    body_id = J.as_integer(f["id"])
    lab = f["laboriousness"]
    fields = f[AP]
    problem = (F.when(~valid, F.lit("malformed_json"))
               .when(body_id.isNull() | (body_id != F.col("request_id")), F.lit("id_mismatch"))
               .when(lab.isNotNull() & ~lab.rlike(J.INTEGER_TEXT), F.lit("bad_laboriousness"))
               .when(fields.isNull() | (fields == "[]"), F.lit("no_fields")))
    return (ok.select("request_id", "fetch_ts", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def quarantine_malformed_json(plan_fetches: DataFrame, unit_fetches: DataFrame,
                              assessment_pages: DataFrame, plan_detail_responses: DataFrame,
                              markup_responses: DataFrame) -> DataFrame:
    """Every landed JSON value that does not parse, with where it came from."""
    def bad(df: DataFrame, table: str, column: str) -> DataFrame:
        return (df.where(F.col(column).isNotNull() & ~J.is_valid_json(column))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "fetch_ts", F.col(column).alias("raw_text")))
    ok200 = F.col("status_code") == 200
    parts = [bad(plan_fetches, "plan_fetches", AP), bad(plan_fetches, "plan_fetches", WP),
             bad(unit_fetches, "unit_fetches", "wp_list"),
             bad(assessment_pages, "assessment_pages", "body"),
             bad(plan_detail_responses.where(ok200), "plan_detail_responses", "body"),
             bad(markup_responses.where(ok200), "markup_responses", "body")]
    return reduce(DataFrame.unionByName, parts)


def practice_width_violations(practice_records: DataFrame) -> DataFrame:
    """One row per practice record and column whose value exceeds its width.
    All five columns are checked in one pass over the records."""
    checks = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"),
                                F.lit(w).alias("width")) for c, w in PRACTICE_WIDTHS.items()])
    return (practice_records.select("id", "fetch_ts", "page", "position", F.explode(checks).alias("c"))
            .where(F.col("c.length") > F.col("c.width"))
            .select("id", "fetch_ts", "page", "position", "c.column_name", F.col("c.length").cast("int").alias("length")))


def constraint_violations(unit_fetches: DataFrame, plans: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows that break the warehouse's unique and column-width rules.

    Candidates: every editor tuple and every (unit, title) over all runs, the
    plan rows and the status codes with their labels.
    """
    editors = editor_tuples(unit_fetches.select("fak_id", "fak_title", "wp_list"))
    units = unit_fetches.select(F.col("fak_id").alias("id"), "fak_title")
    plan_rows = plans
    states = state_codes(versions)
    parts = [
        unique_violations(editors, "editors", "id"),
        width_violations(editors, "editors", EDITOR_WIDTHS),
        unique_violations(units, "units", "id"),
        width_violations(units, "units", {"fak_title": UNIT_TITLE_WIDTH}),
        width_violations(plan_rows, "plans", {"on_check": 20, "qualification": 20}),
        unique_violations(states, "states", "state_name"),
        width_violations(states, "states", {"cop_state": 2, "state_name": 20}),
    ]
    return reduce(DataFrame.unionByName, parts)


def editor_conflicts(unit_fetches: DataFrame) -> DataFrame:
    """Editor ids seen with more than one attribute tuple, and when."""
    obs = editor_observations(unit_fetches).where(F.col("editor_id").isNotNull())
    per_tuple = obs.groupBy("editor_id", *EDITOR_FIELDS).agg(
        F.min("fetch_ts").alias("_first"), F.max("fetch_ts").alias("_last"))
    return (per_tuple.groupBy("editor_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.min("_first").alias("first_seen"),
                 F.max("_last").alias("last_seen"))
            .where(F.col("variants") > 1))


def unit_title_conflicts(unit_fetches: DataFrame) -> DataFrame:
    """Units that arrived under more than one title."""
    per_title = unit_fetches.groupBy("fak_id", "fak_title").agg(
        F.min("fetch_ts").alias("_first"), F.max("fetch_ts").alias("_last"))
    return (per_title.groupBy("fak_id")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.min_by("fak_title", F.struct("_first", "fak_title")).alias("first_title"),
                 F.max_by("fak_title", F.struct("_last", "fak_title")).alias("latest_title"))
            .where(F.col("titles") > 1))


def shared_discipline_codes(plan_fetches: DataFrame) -> DataFrame:
    """Discipline codes carried by more than one work program."""
    el = program_elements(plan_fetches).where(F.col("discipline_code").isNotNull())
    return (el.select("discipline_code", "wp_id").distinct()
            .groupBy("discipline_code").agg(F.count(F.lit(1)).alias("programs"))
            .where(F.col("programs") > 1))


def known_programs(plan_fetches: DataFrame, unit_fetches: DataFrame) -> DataFrame:
    from_plans = program_elements(plan_fetches).select("wp_id")
    from_units = unit_fetches.select(
        J.as_integer(J.object_fields("wp_list", "struct<id:string>")["id"]).alias("wp_id"))
    return from_plans.unionByName(from_units).where(F.col("wp_id").isNotNull()).distinct()


def orphan_program_references(assessments: DataFrame, markup: DataFrame,
                              plan_fetches: DataFrame, unit_fetches: DataFrame) -> DataFrame:
    """Assessments and markup pointing at programs no plan or unit ever listed."""
    refs = (assessments.select(F.lit("assessment").alias("source"), "wp_id")
            .unionByName(markup.select(F.lit("markup").alias("source"), F.col("id").alias("wp_id")))
            .where(F.col("wp_id").isNotNull()))
    known = known_programs(plan_fetches, unit_fetches)
    return (refs.join(known, "wp_id", "left_anti")
            .groupBy("source", "wp_id").agg(F.count(F.lit(1)).alias("references")))


def latest_plan_snapshot(plan_fetches: DataFrame) -> DataFrame:
    """The most recently fetched valid record of every plan, with array sizes."""
    recs = valid_plan_records(plan_fetches)
    packed = F.struct("fetch_ts", AP, WP)
    latest = (recs.groupBy("id").agg(F.max_by(packed, F.struct("fetch_ts", "page", "position")).alias("r"))
              .select("id", "r.fetch_ts", f"r.{AP}", f"r.{WP}"))
    return latest.select("id", "fetch_ts",
                         F.json_array_length(AP).cast("int").alias("n_fields"),
                         F.json_array_length(WP).cast("int").alias("n_programs"), AP, WP)


def assessments_by_wp(assessments: DataFrame) -> DataFrame:
    return (assessments.groupBy("wp_id")
            .agg(F.count(F.lit(1)).alias("assessments"),
                 F.count_if(F.coalesce(F.col("check_point"), F.lit(False))).alias("checkpoints"),
                 F.sum("max").cast("decimal(38,18)").alias("max_total")))


def wp_in_several_states(wps: DataFrame) -> DataFrame:
    return (wps.where(F.col("wp_id").isNotNull() & F.col("wp_status").isNotNull())
            .select("wp_id", "wp_status").distinct()
            .groupBy("wp_id").agg(F.count(F.lit(1)).alias("states"))
            .where(F.col("states") > 1))


def plan_detail_drift(plan_detail_responses: DataFrame, details: DataFrame) -> DataFrame:
    """Stored plan details whose latest usable response says something else.

    Stored details are never refreshed, so a corrected workload or check
    status stays behind; this lists, per stored plan, the latest usable
    response when its ap_isu_id, on_check, laboriousness or fields of study
    (compared as JSON values) differ from the stored row.
    """
    latest = latest_per_plan(plan_detail_responses).withColumnRenamed("plan_id", "id")
    f = F.from_json("body", J.PLAN_DETAIL)
    latest = latest.select("id", F.col("fetch_ts").alias("latest_fetch_ts"),
                           J.as_integer(f["ap_isu_id"]).alias("latest_ap_isu_id"),
                           f["on_check"].alias("latest_on_check"),
                           J.as_int(f["laboriousness"]).alias("latest_laboriousness"),
                           J.canonical(J.parsed(f[AP])).alias("_latest_fields"))
    stored = details.select("id", F.col("update_ts").alias("stored_fetch_ts"),
                            F.col("ap_isu_id").alias("stored_ap_isu_id"),
                            F.col("on_check").alias("stored_on_check"),
                            F.col("laboriousness").alias("stored_laboriousness"),
                            J.canonical(J.parsed(AP)).alias("_stored_fields"))
    both = stored.join(latest, "id")
    fields_changed = ~F.col("_stored_fields").eqNullSafe(F.col("_latest_fields"))
    changed = (~F.col("stored_ap_isu_id").eqNullSafe(F.col("latest_ap_isu_id"))
               | ~F.col("stored_on_check").eqNullSafe(F.col("latest_on_check"))
               | ~F.col("stored_laboriousness").eqNullSafe(F.col("latest_laboriousness"))
               | fields_changed)
    return (both.where(changed & (F.col("latest_fetch_ts") > F.col("stored_fetch_ts")))
            .select("id", "stored_fetch_ts", "latest_fetch_ts", "stored_on_check", "latest_on_check",
                    "stored_laboriousness", "latest_laboriousness", fields_changed.alias("fields_changed")))
