"""What plans teach: disciplines by semester, missing knowledge, credits and readiness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.operators.merge import last_per_key
from currant.plans.common import EXPECTED_CREDITS
from currant.plans.staging import AP, valid_object, valid_plan_records

SLOT = ("struct<id:string,change_type:string,ze_v_sem:array<string>,"
        "work_programs:array<struct<id:string>>>")
PLAN_STRUCTURE = ("struct<discipline_blocks_in_academic_plan:array<struct<name:string,"
                  f"modules_in_discipline_block:array<struct<name:string,slots:array<{SLOT}>>>>>>")


def latest_per_plan(responses: DataFrame) -> DataFrame:
    """``plan_id`` and ``body`` of the latest successful response about each
    plan; a response is about the plan that its body names."""
    plan_id = J.as_integer(F.from_json("body", "struct<id:string>")["id"])
    usable = (responses.where((F.col("status_code") == 200) & F.coalesce(valid_object(), F.lit(False)))
              .select(plan_id.alias("plan_id"), "fetch_ts", "body").where(F.col("plan_id").isNotNull()))
    return last_per_key(usable, ["plan_id"], ["fetch_ts", "body"])


def build_plan_disciplines(plan_structure_responses: DataFrame) -> DataFrame:
    """Every program that a plan teaches, with its place in the plan, semesters and credits.

    The latest structure of each plan is flattened level by level: blocks,
    modules, slots, programs.  A slot without programs (practice, attestation)
    keeps a row without ``wp_id``; a block or module without slots has none.
    ``ze_v_sem`` holds credits by semester; what isn't an integer counts as 0.
    """
    blocks = F.from_json("body", PLAN_STRUCTURE)["discipline_blocks_in_academic_plan"]
    slots = (latest_per_plan(plan_structure_responses)
             .select("plan_id", F.explode(blocks).alias("b"))
             .select("plan_id", F.col("b.name").alias("block_name"), F.explode("b.modules_in_discipline_block").alias("m"))
             .select("plan_id", "block_name", F.col("m.name").alias("module_name"), F.explode("m.slots").alias("s")))
    credits = F.transform("s.ze_v_sem", lambda x: F.coalesce(J.as_int(x), F.lit(0)))
    programs = slots.select("plan_id", "block_name", "module_name", J.as_integer("s.id").alias("slot_id"), F.col("s.change_type").alias("change_type"),
                            credits.alias("c"), F.explode_outer("s.work_programs").alias("p"))
    taught = F.transform("c", lambda n: n > 0)
    last = F.size("c") + 1 - F.nullif(F.array_position(F.reverse(taught), F.lit(True)), F.lit(0))
    return programs.select(
        "plan_id", "block_name", "module_name", "slot_id", "change_type", J.as_integer("p.id").alias("wp_id"),
        F.nullif(F.array_position(taught, F.lit(True)), F.lit(0)).cast("int").alias("first_semester"), last.cast("int").alias("last_semester"),
        F.aggregate("c", F.lit(0), lambda total, n: total + n).alias("credits")).distinct()


def markup_items(markup: DataFrame, column: str) -> DataFrame:
    """``wp_id`` and ``item_id``: the knowledge items of one markup column, each once."""
    return (markup.select(F.col("id").alias("wp_id"), F.explode(J.elements(column, J.MARKUP_ITEMS)).alias("e"))
            .select("wp_id", J.as_integer("e.item.id").alias("item_id")).where(F.col("item_id").isNotNull()).distinct())


def plan_prerequisite_gaps(disciplines: DataFrame, markup: DataFrame) -> DataFrame:
    """Knowledge that a plan's programs require but that no other program of the
    plan has taught by then.

    When an item is first taught by another program follows from the two programs
    that end first among those teaching it: the first, or the second where the
    first is the asking program itself.  So programs aren't paired with each other.
    """
    programs = (disciplines.where(F.col("wp_id").isNotNull()).groupBy("plan_id", "wp_id")
                .agg(F.min("first_semester").alias("start_semester"), F.max("last_semester").alias("end_semester"))
                .where(F.col("start_semester").isNotNull()))
    earliest = Window.partitionBy("plan_id", "item_id").orderBy("end_semester", "wp_id")
    teachers = (programs.join(markup_items(markup, "outcomes"), "wp_id")
                .withColumn("n", F.row_number().over(earliest)).where(F.col("n") <= 2)
                .groupBy("plan_id", "item_id")
                .agg(F.max(F.when(F.col("n") == 1, F.col("wp_id"))).alias("first_wp"), F.min("end_semester").alias("first_end"),
                     F.max(F.when(F.col("n") == 2, F.col("end_semester"))).alias("second_end")))
    taught = F.when(F.col("first_wp") == F.col("wp_id"), F.col("second_end")).otherwise(F.col("first_end"))
    return (programs.join(markup_items(markup, "prerequisites"), "wp_id").join(teachers, ["plan_id", "item_id"], "left")
            .select("plan_id", "wp_id", "item_id", "start_semester", taught.alias("taught_semester"))
            .where(F.col("taught_semester").isNull() | (F.col("taught_semester") >= F.col("start_semester")))
            .withColumn("problem", F.when(F.col("taught_semester").isNull(), "never_taught").otherwise("taught_too_late")))


def plan_workload_diagnosis(details: DataFrame, disciplines: DataFrame) -> DataFrame:
    """Whether a plan's workload is wrong as declared, in the sum of its slots, or both.

    One row per stored plan and degree level.  A slot counts once, with its
    greatest credits, however many programs or modules share it.
    """
    slots = disciplines.groupBy("plan_id", "slot_id").agg(F.max("credits").alias("credits"))
    totals = slots.groupBy("plan_id").agg(F.coalesce(F.sum(F.when(F.col("slot_id").isNotNull(), F.col("credits"))), F.lit(0)).alias("block_credits"))
    levels = (details.select(F.col("id").alias("plan_id"), "laboriousness", F.explode(J.elements(AP, J.FIELDS_OF_STUDY)).alias("f"))
              .select("plan_id", F.col("f.qualification").alias("qualification"), "laboriousness").distinct())
    expected = F.lit(None).cast("int")
    for level, credits in EXPECTED_CREDITS.items():
        expected = F.when(F.col("qualification") == level, credits).otherwise(expected)
    declared = F.coalesce(F.col("laboriousness") == F.col("expected"), F.lit(False))
    summed = F.col("block_credits") == F.col("expected")
    return (levels.withColumn("expected", expected).join(totals, "plan_id", "left")
            .select("plan_id", "qualification", "laboriousness", "expected", "block_credits",
                    F.when(F.col("expected").isNull(), "no_rule").when(F.col("block_credits").isNull(), "no_blocks")
                    .when(declared & summed, "correct").when(summed, "declared_wrong").when(declared, "blocks_wrong")
                    .otherwise("both_wrong").alias("finding")))


def _has_items(column: str) -> Column:
    return F.coalesce(F.json_array_length(column) > 0, F.lit(False))


def program_readiness(plan_fetches: DataFrame, assessments: DataFrame, markup: DataFrame, editors: DataFrame, year: int) -> DataFrame:
    """What each program taught in one year's plans still lacks: a description,
    approval, assessments or markup, and the editors who must supply it.

    ``editors`` links programs to editors.  A program's state is its element in
    the most recently fetched of these plans.
    """
    order = ["fetch_ts", "page", "position"]
    latest = last_per_key(valid_plan_records(plan_fetches).select("id", *order, "ap_key", "wp_key"), ["id"], order)
    of_year = F.exists(J.elements("ap_key", J.FIELDS_OF_STUDY), lambda f: J.as_int(f["year"]) == year)
    listed = (latest.where(of_year).select("id", *order, F.posexplode(J.elements("wp_key", J.PLAN_PROGRAMS)).alias("pos", "e"))
              .select("id", J.as_integer("e.id").alias("wp_id"), F.struct(*order, "pos").alias("place"), F.struct("e.status", "e.description").alias("state"))
              .where(F.col("wp_id").isNotNull()))
    programs = (listed.groupBy("wp_id", "id").agg(F.max_by("state", "place").alias("state"), F.max("place").alias("place"))
                .groupBy("wp_id").agg(F.count("*").alias("plans"), F.max_by("state", "place").alias("state")))
    assessed = assessments.select("wp_id").where(F.col("wp_id").isNotNull()).distinct().withColumn("assessed", F.lit(True))
    marked = markup.where(_has_items("prerequisites") & _has_items("outcomes")).select(F.col("id").alias("wp_id"), F.lit(True).alias("marked_up"))
    named = editors.where("wp_id is not null and editor_id is not null").groupBy("wp_id").agg(F.sort_array(F.collect_set("editor_id")).alias("editor_ids"))
    checks = ["annotated", "approved", "assessed", "marked_up"]
    known = (programs.join(assessed, "wp_id", "left").join(marked, "wp_id", "left").join(named, "wp_id", "left")
             .withColumns({"status": F.col("state.status"), "annotated": F.length("state.description") > 0, "approved": F.col("state.status") == "AC"})
             .withColumns({c: F.coalesce(c, F.lit(False)) for c in checks}))
    missing = sum((F.when(F.col(c), 0).otherwise(1) for c in checks), F.lit(0))
    return known.select("wp_id", "plans", "status", *checks, missing.alias("missing"),
                        F.coalesce("editor_ids", F.expr("cast(array() as array<bigint>)")).alias("editor_ids"))
