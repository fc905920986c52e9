"""Staging loads: landed API intake to staged tables.

Each load is a function from intake (and, for incremental loads, the table
stored so far) to the rows to write plus the rows set aside in quarantine.
Loads compare against what is stored with anti joins, so replaying a run
adds nothing and a restart after a stop simply repeats the last load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.operators.merge import first_per_key, new_keys, new_versions, upsert_last
from currant.plans.common import Loaded, run_date, run_timestamp

AP = "academic_plan_in_field_of_study"
WP = "wp_in_academic_plan"
MIN_DETAIL_ID = 7220

# Declared source widths of the staged internship table, in characters.
PRACTICE_WIDTHS = {
    "discipline_code": 20,
    "language": 20,
    "ze_v_sem": 30,
    "practice_base": 20,
    "structural_unit": 30,
}


def json_key(c) -> Column:
    """Comparison key of a JSON text: its canonical form when it parses, the
    raw text (marked) when it does not, NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    v = J.parsed(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(J.is_valid_json(c, v), J.canonical(v))
            .otherwise(F.concat(F.lit("\u0000"), c)))


# -- plans --------------------------------------------------------------------

def plan_records(plan_fetches: DataFrame) -> DataFrame:
    """Plan records with validity and canonical payload columns.

    ``valid`` holds when the id is set and each JSON column is NULL or one
    complete JSON value; ``ap_key`` and ``wp_key`` are the canonical texts.
    """
    ap_v, wp_v = J.parsed(AP), J.parsed(WP)
    df = plan_fetches.select("*", ap_v.alias("_ap_v"), wp_v.alias("_wp_v"))
    ap_ok = F.col(AP).isNull() | J.is_valid_json(AP, F.col("_ap_v"))
    wp_ok = F.col(WP).isNull() | J.is_valid_json(WP, F.col("_wp_v"))
    return (df.select(
        *plan_fetches.columns,
        (F.col("id").isNotNull() & ap_ok & wp_ok).alias("valid"),
        F.when(F.col("id").isNull(), F.lit("null_id"))
         .when(~(ap_ok & wp_ok), F.lit("malformed_json")).alias("problem"),
        J.canonical(F.col("_ap_v")).alias("ap_key"),
        J.canonical(F.col("_wp_v")).alias("wp_key")))


def valid_plan_records(plan_fetches: DataFrame) -> DataFrame:
    return plan_records(plan_fetches).where("valid")


def payload_digest(ap: Column, wp: Column) -> Column:
    """A 256-bit digest of a canonical payload, a short join key for change detection."""
    return F.sha2(F.to_json(F.struct(ap.alias("a"), wp.alias("w"))), 256)


def load_work_programs(plan_fetches: DataFrame, history: DataFrame | None = None,
                       against: str = "history") -> Loaded:
    """Plan versions to append: one row per (id, payload) never stored before,
    with the payload's ``digest``, the only part of ``history`` that is compared.

    The payload (fields of study, work programs) is compared as JSON values
    through its canonical text; ``update_ts`` is the earliest fetch time of
    any record carrying it, so a late landing counts at its fetch time (for
    versions stored before it landed, see ``earlier_times``).
    A return to an earlier payload (A, B, A) finds it and adds nothing.  With ``against="latest"`` a payload is
    compared only with each plan's latest stored version, so a return to an
    earlier payload is stored again; within one batch, consecutive repeats
    of a payload then collapse by fetch order.
    """
    records = plan_records(plan_fetches)
    batch = (records.where("valid")
             .groupBy("id", "ap_key", "wp_key")
             .agg(F.min("fetch_ts").alias("update_ts"))
             .select("id", F.col("ap_key").alias(AP), F.col("wp_key").alias(WP), "update_ts",
                     payload_digest(F.col("ap_key"), F.col("wp_key")).alias("digest")))
    if against == "latest":
        batch = _changes_against_latest(records.where("valid"), history)
    elif history is not None:
        stored = history.select("id", "digest").distinct()
        batch = batch.join(stored, ["id", "digest"], "left_anti").select(*batch.columns)
    quarantine = records.where(~F.col("valid")).select(*plan_fetches.columns, "problem")
    return Loaded(batch, quarantine)


def earlier_times(plan_fetches: DataFrame, history: DataFrame) -> DataFrame:
    """Fetch times (id, digest, update_ts) that precede the time of a stored
    version: its payload was also fetched earlier, but that record landed later."""
    seen = (valid_plan_records(plan_fetches)
            .groupBy("id", payload_digest(F.col("ap_key"), F.col("wp_key")).alias("digest"))
            .agg(F.min("fetch_ts").alias("update_ts")))
    stored = history.groupBy("id", "digest").agg(F.min("update_ts").alias("_stored"))
    return (seen.join(stored, ["id", "digest"]).where(F.col("update_ts") < F.col("_stored"))
            .select("id", "digest", "update_ts"))


def at_earliest_times(versions: DataFrame, times: DataFrame) -> DataFrame:
    """Stored versions, each at the smallest time recorded for it in either table."""
    least = times.groupBy("id", "digest").agg(F.min("update_ts").alias("_earlier"))
    return (versions.join(least, ["id", "digest"], "left")
            .withColumn("update_ts", F.least("update_ts", "_earlier")).select(*versions.columns))


def _changes_against_latest(valid: DataFrame, history: DataFrame | None) -> DataFrame:
    """Versions where the payload differs from the plan's previous payload,
    the first one compared with the latest stored version."""
    recs = (valid.select("id", "fetch_ts", "page", "position", "ap_key", "wp_key").distinct()
            .withColumn("_d", payload_digest(F.col("ap_key"), F.col("wp_key"))))
    w = Window.partitionBy("id").orderBy("fetch_ts", "page", "position", "_d")
    prev = F.lag("_d").over(w)
    if history is not None:
        latest = (history.groupBy("id")
                  .agg(F.max_by("digest", "update_ts").alias("_stored")))
        recs = recs.join(latest, "id", "left")
        prev = F.coalesce(prev, F.col("_stored"))
    changed = recs.withColumn("_prev", prev).where(~F.col("_d").eqNullSafe(F.col("_prev")))
    return changed.select("id", F.col("ap_key").alias(AP), F.col("wp_key").alias(WP),
                          F.col("fetch_ts").alias("update_ts"), F.col("_d").alias("digest"))


def plan_versions(plan_fetches: DataFrame) -> DataFrame:
    """Every staged plan version, as a first full load of the intake stores them."""
    return load_work_programs(plan_fetches).rows.drop("digest")


def version_programs(versions: DataFrame, *keep: str) -> DataFrame:
    """One row per work-program element of each plan version, with its position
    and the version's columns named in ``keep``."""
    return (versions
            .select(F.col("id").alias("plan_id"), "update_ts", *keep,
                    F.posexplode(J.elements(WP, J.PLAN_PROGRAMS)).alias("pos", "e"))
            .select("plan_id", "update_ts", *keep, "pos",
                    J.as_integer("e.id").alias("wp_id"),
                    F.col("e.discipline_code").alias("discipline_code"),
                    F.col("e.title").alias("title"),
                    F.col("e.description").alias("description"),
                    F.col("e.status").alias("status")))


def load_wp_details(versions: DataFrame, run_ts, target: DataFrame | None = None,
                    only_new: bool = False) -> DataFrame:
    """Distinct complete work-program rows of the staged plan arrays.

    Code and status are cut to 20 characters; a row with any NULL field is
    dropped (so programs without a description vanish while an empty
    description stays); every row is stamped with the run time.  Each run
    appends all of them; with ``only_new`` a row already stored (same five
    fields) is not appended again.
    """
    progs = version_programs(versions).select(
        F.col("wp_id").alias("id"),
        F.substring("discipline_code", 1, 20).alias("discipline_code"),
        "title", "description",
        F.substring("status", 1, 20).alias("status"))
    rows = progs.distinct().na.drop("any")
    if only_new and target is not None:
        rows = new_versions(target, rows, ["id", "discipline_code", "title", "description", "status"])
    return rows.withColumn("update_ts", run_timestamp(run_ts))


# -- structural units ---------------------------------------------------------

def _listing_rows(unit_fetches: DataFrame) -> DataFrame:
    return (unit_fetches.where(F.col("position").isNotNull())
            .select("fetch_ts", "fak_id", "fak_title", "position", "wp_list").distinct())


def load_units_full(unit_fetches: DataFrame) -> DataFrame:
    """The latest run's listing of every unit, landed repeats counted once."""
    latest = unit_fetches.select(F.max(run_date(F.col("fetch_ts")))).scalar()
    start = latest.cast("timestamp_ntz")
    rows = unit_fetches.where((F.col("fetch_ts") >= start)
                              & (F.col("fetch_ts") < start + F.expr("INTERVAL 1 DAY"))
                              & F.col("position").isNotNull())
    return rows.select("fak_id", "fak_title", "position", "wp_list").distinct().drop("position")


def load_units_incremental(unit_fetches: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Unit listings to append, run by run.

    A listing (one unit in one run) is stored whole when its first program
    (lowest position) equals, as a JSON value, no row stored so far for that
    unit.  Whether a run is stored depends on which earlier runs were.  So joins
    find the unbroken spans of runs that list each first program, and only the
    short sequence of a unit's runs is folded in order with a higher-order
    function, never the rows themselves.
    """
    rows = (_listing_rows(unit_fetches)
            .withColumn("run", run_date(F.col("fetch_ts")))
            .withColumn("wp_key", json_key("wp_list")))
    listings = (rows.groupBy("fak_id", "run")
                .agg(F.min_by("wp_key", F.struct("position", "wp_key")).alias("first_key"),
                     F.min("fetch_ts").alias("update_ts"))
                .withColumn("n", F.row_number().over(Window.partitionBy("fak_id").orderBy("run"))))
    firsts = listings.select("fak_id", F.col("first_key").alias("wp_key")).distinct()
    listed = (rows.join(firsts, (rows.fak_id == firsts.fak_id) & rows.wp_key.eqNullSafe(firsts.wp_key), "left_semi")
              .select("fak_id", "run", "wp_key").distinct().join(listings.select("fak_id", "run", "n"), ["fak_id", "run"]))
    series = F.col("n") - F.row_number().over(Window.partitionBy("fak_id", "wp_key").orderBy("n"))
    spans = (listed.withColumn("series", series).groupBy("fak_id", "wp_key", "series").agg(F.struct(F.min("n").alias("first"), F.max("n").alias("last")).alias("span"))
             .groupBy(F.col("fak_id").alias("_fak"), "wp_key").agg(F.collect_list("span").alias("spans")))
    info = (listings.join(spans, (listings.fak_id == spans._fak) & listings.first_key.eqNullSafe(spans.wp_key), "left")
            .select("fak_id", "run", "first_key", "n", "spans"))
    if history is not None:
        stored = history.select("fak_id", json_key("wp_list").alias("wp_key")).distinct()
        seen = info.join(stored, (info.fak_id == stored.fak_id)
                         & info.first_key.eqNullSafe(stored.wp_key), "left_semi")
        info = info.join(seen.select("fak_id", "run", F.lit(True).alias("in_history")),
                         ["fak_id", "run"], "left")
    else:
        info = info.withColumn("in_history", F.lit(None).cast("boolean"))
    seq = (info.groupBy("fak_id")
           .agg(F.array_sort(F.collect_list(F.struct(
               "n", "run", F.coalesce("in_history", F.lit(False)).alias("in_history"), "spans"))).alias("seq")))
    among = lambda acc, spans: F.exists(acc, lambda j: F.exists(spans, lambda s: j["n"].between(s["first"], s["last"])))
    stored_runs = seq.select("fak_id", F.explode(F.aggregate(
        "seq", F.array().cast("array<struct<n:int,run:date>>"),
        lambda acc, x: F.when(x["in_history"] | among(acc, x["spans"]), acc)
        .otherwise(F.array_append(acc, F.struct(x["n"], x["run"]))))).alias("stored")).select("fak_id", "stored.run")
    return (rows.join(stored_runs, ["fak_id", "run"], "left_semi")
            .join(listings.select("fak_id", "run", "update_ts"), ["fak_id", "run"])
            .select("fak_id", "fak_title", "wp_list", "update_ts"))


# -- assessments --------------------------------------------------------------

ASSESSMENT_COLUMNS = ["id", "type", "name", "description", "check_point", "deadline", "semester",
                      "min", "max", "descipline_sections", "evaluation_criteria", "wp_id"]
ARRIVAL = ["arrival_ts", "arrival_page", "arrival_pos"]


def valid_object(body: str = "body") -> Column:
    return J.is_valid_json(body) & J.is_json_object(body)


def assessment_records(assessment_pages: DataFrame) -> DataFrame:
    """Every record of every well-formed page, with its arrival order."""
    pages = assessment_pages.distinct().where(valid_object())
    r = (pages.select("fetch_ts", "page",
                      F.posexplode(F.from_json("body", J.ASSESSMENT_PAGE)["results"]).alias("pos", "r")))
    return r.select(
        J.as_integer("r.id").alias("id"),
        F.col("r.type").alias("type"), F.col("r.name").alias("name"),
        F.col("r.description").alias("description"),
        F.col("r.check_point").try_cast("boolean").alias("check_point"),
        J.as_int("r.deadline").alias("deadline"), J.as_int("r.semester").alias("semester"),
        F.try_variant_get("r.min", "$", "string").try_cast("decimal(38,18)").alias("min"),
        F.try_variant_get("r.max", "$", "string").try_cast("decimal(38,18)").alias("max"),
        F.col("r.descipline_sections").alias("descipline_sections"),
        F.col("r.evaluation_criteria").alias("evaluation_criteria"),
        J.as_integer("r.wp_id").alias("wp_id"),
        F.col("fetch_ts").alias("arrival_ts"), F.col("page").alias("arrival_page"),
        F.col("pos").alias("arrival_pos"))


def load_evaluation_tools(assessment_pages: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Upsert assessments by id: the last arriving record wins (arrival order is
    fetch time, page, place on the page); ids are never deleted.  The arrival
    columns stay in the table so replays and restarts change nothing."""
    recs = assessment_records(assessment_pages).where(F.col("id").isNotNull())
    rows = upsert_last(target, recs, ["id"], ARRIVAL)
    quarantine = assessment_pages.where(~F.coalesce(valid_object(), F.lit(False)))
    return Loaded(rows, quarantine)


# -- plan details -------------------------------------------------------------

def described_plans(plan_detail_responses: DataFrame, versions: DataFrame, min_id: int = MIN_DETAIL_ID) -> DataFrame:
    """The responses with ``body_id``, the plan that a successful response
    describes, and ``usable``: whether it answers for a staged plan above ``min_id``."""
    body_id = F.when((F.col("status_code") == 200) & valid_object(), J.as_integer(F.from_json("body", "struct<id:string>")["id"]))
    staged = versions.where(F.col("id") > min_id).select(F.col("id").alias("request_id"), F.lit(True).alias("_staged")).distinct()
    return (plan_detail_responses.withColumn("body_id", body_id).join(staged, "request_id", "left")
            .withColumn("usable", F.col("body_id").isNotNull() & F.col("_staged").isNotNull()).drop("_staged"))


def load_plan_details(plan_detail_responses: DataFrame, versions: DataFrame,
                      target: DataFrame | None = None, min_id: int = MIN_DETAIL_ID) -> Loaded:
    """Details of plans, from the earliest usable response about each; a plan
    with a stored detail is never refreshed.

    A response answers a request for a staged plan with id above ``min_id``, but
    the plan it describes is the one its body names.  Only the ids of
    ``versions`` are read, so valid plan records serve as well."""
    responses = described_plans(plan_detail_responses, versions, min_id)
    first = first_per_key(responses.where("usable").select("body_id", "fetch_ts", "body"),
                          ["body_id"], ["fetch_ts", "body"])
    f = F.from_json("body", J.PLAN_DETAIL)
    rows = first.select(
        F.col("body_id").alias("id"),
        J.as_integer(f["ap_isu_id"]).alias("ap_isu_id"),
        f["on_check"].alias("on_check"),
        J.as_int(f["laboriousness"]).alias("laboriousness"),
        f[AP].alias(AP),
        F.col("fetch_ts").alias("update_ts"))
    quarantine = responses.where("status_code = 200 and body_id is null").select(*plan_detail_responses.columns)
    return Loaded(new_keys(target, rows, ["id"]), quarantine)


# -- markup -------------------------------------------------------------------

MARKUP_COLUMNS = ["id", "title", "discipline_code", "prerequisites", "outcomes"]


def markup_records(markup_responses: DataFrame) -> DataFrame:
    ok = (F.col("status_code") == 200) & F.coalesce(valid_object(), F.lit(False))
    f = F.from_json("body", J.MARKUP)
    return (markup_responses.where(ok).select(
        J.as_integer(f["id"]).alias("id"), f["title"].alias("title"),
        J.as_int(f["discipline_code"]).alias("discipline_code"),
        f["prerequisites"].alias("prerequisites"), f["outcomes"].alias("outcomes"),
        F.col("fetch_ts").alias("arrival_ts"))
        .where(F.col("id").isNotNull()))


def load_markup(markup_responses: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Upsert prerequisites and outcomes by program id; the latest usable
    response wins.  Failed and malformed responses are set aside."""
    rows = upsert_last(target, markup_records(markup_responses), ["id"],
                       ["arrival_ts", "title", "prerequisites", "outcomes", "discipline_code"])
    bad = (F.col("status_code") != 200) | ~F.coalesce(valid_object(), F.lit(False))
    return Loaded(rows, markup_responses.where(bad))


# -- internships --------------------------------------------------------------

def load_practice(practice_records: DataFrame) -> Loaded:
    """The latest practice dump as the new staged table; rows with a value
    over its declared width go to quarantine instead."""
    from currant.sources.intake import PRACTICE_FIELDS
    over = None
    for c, w in PRACTICE_WIDTHS.items():
        cond = F.coalesce(F.length(c) > w, F.lit(False))
        over = cond if over is None else over | cond
    cols = ["id", *PRACTICE_FIELDS]
    return Loaded(practice_records.where(~over).select(*cols),
                  practice_records.where(over))
