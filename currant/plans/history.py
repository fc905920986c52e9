"""Histories and change feeds over the fetch runs.

A fetch run is the calendar date of the fetch time.  Histories collapse
consecutive equal observations into validity intervals; change feeds compare
each run where an entity appears with its previous such run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.operators.history import scd2
from currant.plans.common import run_date
from currant.plans.detail import EDITOR_FIELDS
from currant.plans.staging import AP, WP, payload_digest, valid_plan_records

RECORD_ORDER = ["fetch_ts", "page", "position"]


def plan_version_history(plan_fetches: DataFrame) -> DataFrame:
    """Type 2 history of plan payloads: one row per run of unchanged payload."""
    recs = (valid_plan_records(plan_fetches)
            .select("id", "fetch_ts", "page", "position",
                    F.col("ap_key").alias(AP), F.col("wp_key").alias(WP))
            .distinct()
            .withColumn("_d", payload_digest(F.col(AP), F.col(WP))))
    return scd2(recs, ["id"], RECORD_ORDER + ["_d"], ["_d"], "fetch_ts", carry=[AP, WP]).select(
        "id", AP, WP, "valid_from", "valid_to", "is_current")


def program_elements(plan_fetches: DataFrame) -> DataFrame:
    """Program elements of valid plan records with an integer id."""
    recs = valid_plan_records(plan_fetches)
    return (recs.select("id", "fetch_ts", "page", "position",
                        F.posexplode(J.elements(F.col("wp_key"), J.PLAN_PROGRAMS)).alias("pos", "e"))
            .select(F.col("id").alias("plan_id"), "fetch_ts", "page", "position", "pos",
                    J.as_integer("e.id").alias("wp_id"),
                    F.col("e.discipline_code").alias("discipline_code"),
                    F.col("e.description").alias("description"),
                    F.col("e.status").alias("status"))
            .where(F.col("wp_id").isNotNull()))


def program_status_by_run(plan_fetches: DataFrame) -> DataFrame:
    """A program's status in each run: its element in the run's latest record
    listing it (the later element if listed twice); NULL is a value."""
    el = program_elements(plan_fetches).withColumn("run", run_date(F.col("fetch_ts")))
    return (el.groupBy("wp_id", "run")
            .agg(F.max_by("status", F.struct("fetch_ts", "page", "position", "pos")).alias("status")))


def wp_status_history(plan_fetches: DataFrame) -> DataFrame:
    return scd2(program_status_by_run(plan_fetches), ["wp_id"], ["run"], ["status"], "run").select(
        "wp_id", "status", "valid_from", "valid_to", "is_current")


def status_transitions(plan_fetches: DataFrame) -> DataFrame:
    """How often programs moved from one status to another between consecutive runs."""
    s = program_status_by_run(plan_fetches)
    w = Window.partitionBy("wp_id").orderBy("run")
    moves = (s.select("wp_id", "run", F.lag("status").over(w).alias("from_status"),
                      F.col("status").alias("to_status"), F.lag("run").over(w).alias("_prev"))
             .where(F.col("_prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status"))))
    return moves.groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))


def editor_observations(unit_fetches: DataFrame) -> DataFrame:
    """Editor elements of parseable unit rows, with integer ids."""
    ok = unit_fetches.where(F.col("wp_list").isNotNull() & J.is_valid_json("wp_list"))
    return (ok.select("fetch_ts", F.explode(J.object_fields("wp_list", J.UNIT_PROGRAM)["editors"]).alias("e"))
            .select("fetch_ts", J.as_integer("e.id").alias("editor_id"),
                    *[F.col(f"e.{c}").alias(c) for c in EDITOR_FIELDS]))


def editor_history(unit_fetches: DataFrame) -> DataFrame:
    """Type 2 history of editor attributes over the runs.  When one run shows
    several tuples for an id, the smallest by (email, username, isu_number,
    first_name, last_name) stands for the run."""
    obs = editor_observations(unit_fetches).where(F.col("editor_id").isNotNull())
    order = ["email", "username", "isu_number", "first_name", "last_name"]
    per_run = (obs.withColumn("run", run_date(F.col("fetch_ts")))
               .groupBy("editor_id", "run").agg(F.min(F.struct(*order)).alias("t"))
               .select("editor_id", "run", *[F.col(f"t.{c}").alias(c) for c in order]))
    return scd2(per_run, ["editor_id"], ["run"], EDITOR_FIELDS, "run").select(
        "editor_id", *EDITOR_FIELDS, "valid_from", "valid_to", "is_current")


def _set_changes(members: DataFrame, appearances: DataFrame, key: str) -> DataFrame:
    """Added and removed members between each run and the key's previous run.

    ``appearances`` holds (key, run) for every run where the key appears (an
    empty set included); ``members`` holds (key, run, wp_id).  Each key's runs
    are numbered.  A member was added where the run before lacks it, and removed
    where the next one does.
    """
    runs = Window.partitionBy(key).orderBy("run")
    numbered = appearances.distinct().select(key, "run", F.row_number().over(runs).alias("n"), F.lead("run").over(runs).alias("next_run"))
    through = Window.partitionBy(key, "wp_id").orderBy("n")
    seen = (members.distinct().join(numbered, [key, "run"])
            .select(key, "wp_id", "run", "n", "next_run", F.lag("n").over(through).alias("last_n"), F.lead("n").over(through).alias("next_n")))
    added = (F.col("n") > 1) & ~F.coalesce(F.col("last_n") == F.col("n") - 1, F.lit(False))
    removed = F.col("next_run").isNotNull() & ~F.coalesce(F.col("next_n") == F.col("n") + 1, F.lit(False))
    changes = F.array(F.when(added, F.struct(F.col("run").alias("run_date"), F.lit("added").alias("change"))),
                      F.when(removed, F.struct(F.col("next_run").alias("run_date"), F.lit("removed").alias("change"))))
    return (seen.where(added | removed).select(key, "wp_id", F.explode(changes).alias("c")).where(F.col("c").isNotNull())
            .select(key, "c.run_date", "wp_id", "c.change"))


def plan_program_changes(plan_fetches: DataFrame) -> DataFrame:
    """Programs added to or removed from each plan since its previous run."""
    recs = valid_plan_records(plan_fetches).withColumn("run", run_date(F.col("fetch_ts")))
    latest = (recs.groupBy(F.col("id").alias("plan_id"), "run")
              .agg(F.max_by("wp_key", F.struct(*RECORD_ORDER)).alias("wp_key")))
    members = (latest.select("plan_id", "run", F.explode(J.elements(F.col("wp_key"), J.PLAN_PROGRAMS)).alias("e"))
               .select("plan_id", "run", J.as_integer("e.id").alias("wp_id"))
               .where(F.col("wp_id").isNotNull()))
    return _set_changes(members, latest.select("plan_id", "run"), "plan_id")


def unit_program_changes(unit_fetches: DataFrame) -> DataFrame:
    """Programs that joined or left each unit's listing since its previous run."""
    rows = unit_fetches.withColumn("run", run_date(F.col("fetch_ts")))
    listed = rows.where(F.col("position").isNotNull() & J.is_valid_json("wp_list"))
    members = (listed.select("fak_id", "run",
                             J.as_integer(J.object_fields("wp_list", "struct<id:string>")["id"]).alias("wp_id"))
               .where(F.col("wp_id").isNotNull()))
    return _set_changes(members, rows.select("fak_id", "run"), "fak_id")


def markup_history(markup_responses: DataFrame) -> DataFrame:
    """Type 2 history of each program's prerequisites and outcomes across the
    usable markup responses, compared as JSON values, by fetch time."""
    from currant.plans.staging import markup_records
    recs = markup_records(markup_responses).select(
        "id", "arrival_ts", "title", "discipline_code", "prerequisites", "outcomes",
        J.canonical(J.parsed("prerequisites")).alias("_p"), J.canonical(J.parsed("outcomes")).alias("_o"))
    return (scd2(recs, ["id"], ["arrival_ts", "_p", "_o"], ["_p", "_o"], "arrival_ts",
                 carry=["title", "discipline_code", "prerequisites", "outcomes"])
            .select(F.col("id").alias("wp_id"), "title", "discipline_code", "prerequisites", "outcomes",
                    "valid_from", "valid_to", "is_current"))


def _plain(value: Column) -> Column:
    """A JSON value for readers: strings as text, null as NULL, anything else as JSON text."""
    text = F.to_json(value)
    return F.when(text.startswith('"'), F.try_variant_get(value, "$", "string")).when(text != "null", text)


def _comparable(value: Column) -> Column:
    """A text that equal JSON values share; an integer equals itself in quotes, and a missing value null."""
    return F.coalesce(F.regexp_replace(F.to_json(value), r'^"(-?[0-9]+)"$', "$1"), F.lit("null"))


def plan_version_changes(plan_fetches: DataFrame) -> DataFrame:
    """What changed between consecutive versions of each plan: programs and
    fields of study added or removed, and the properties edited, with old and new values.

    Each element is followed through its plan's numbered versions.  It was added
    where the version before lacks it, removed where the next one does, and
    compared key by key where its text differs.  So versions aren't joined.
    """
    recs = (valid_plan_records(plan_fetches).select("id", *RECORD_ORDER, "ap_key", "wp_key").distinct()
            .withColumn("_d", payload_digest(F.col("ap_key"), F.col("wp_key"))))
    order = RECORD_ORDER + ["_d"]
    versions = (scd2(recs, ["id"], order, ["_d"], "fetch_ts", carry=["ap_key", "wp_key", *RECORD_ORDER])
                .withColumn("n", F.row_number().over(Window.partitionBy("id").orderBy(*order))))
    parts = F.explode(F.array(F.struct(F.lit("program").alias("part"), F.lit("$.id").alias("path"), F.col("wp_key").alias("items")),
                              F.struct(F.lit("field").alias("part"), F.lit("$.ap_isu_id").alias("path"), F.col("ap_key").alias("items"))))
    listed = (versions.select("id", "n", "valid_from", "valid_to", parts.alias("p"))
              .select("id", "n", "valid_from", "valid_to", "p.part", F.posexplode(J.elements("p.items", "array<variant>")).alias("pos", "e")))
    key = F.when(F.col("part") == "program", F.try_variant_get("e", "$.id", "string")).otherwise(F.try_variant_get("e", "$.ap_isu_id", "string"))
    elements = (listed.withColumn("element_id", J.as_integer(key)).where(F.col("element_id").isNotNull())
                .groupBy("id", "part", "element_id", "n", "valid_from", "valid_to").agg(F.max_by(F.to_json("e"), "pos").alias("text")))
    through = Window.partitionBy("id", "part", "element_id").orderBy("n")
    seen = elements.select("*", F.lag("n").over(through).alias("last_n"), F.lag("text").over(through).alias("old"), F.lead("n").over(through).alias("next_n"))
    came = (F.col("n") > 1) & ~F.coalesce(F.col("last_n") == F.col("n") - 1, F.lit(False))
    went = F.col("valid_to").isNotNull() & ~F.coalesce(F.col("next_n") == F.col("n") + 1, F.lit(False))
    edited = (F.col("last_n") == F.col("n") - 1) & (F.col("old") != F.col("text"))

    properties = "map<string,variant>"
    old, new = F.from_json("old", properties), F.from_json("text", properties)
    keys = F.array_distinct(F.concat(F.map_keys(old), F.map_keys(new)))
    compared = F.transform(keys, lambda k: F.struct(k.alias("property"), F.try_element_at(old, k).alias("a"), F.try_element_at(new, k).alias("b")))
    nothing = F.lit(None).cast("string")
    row = lambda change, at: F.struct(at.alias("valid_from"), F.lit(change).alias("change"), nothing.alias("property"), nothing.alias("old_value"), nothing.alias("new_value"))
    edits = F.transform(F.filter(compared, lambda c: _comparable(c["a"]) != _comparable(c["b"])), lambda c: F.struct(
        F.col("valid_from"), F.lit("edited").alias("change"), c["property"].alias("property"), _plain(c["a"]).alias("old_value"), _plain(c["b"]).alias("new_value")))
    none = F.filter(F.array(row("", F.col("valid_from"))), lambda _: F.lit(False))
    changes = F.concat(F.when(came, F.array(row("added", F.col("valid_from")))).otherwise(none),
                       F.when(went, F.array(row("removed", F.col("valid_to")))).otherwise(none), F.when(edited, edits).otherwise(none))
    return (seen.where(came | went | edited).select(F.col("id").alias("plan_id"), "part", "element_id", F.explode(changes).alias("c"))
            .select("plan_id", "c.valid_from", "part", "element_id", "c.change", "c.property", "c.old_value", "c.new_value"))
