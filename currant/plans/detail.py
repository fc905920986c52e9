"""Detail layer: dimensions, facts and link tables built from staging.

Every builder reads staged rows, parses each JSON column once, and returns
the table to write.  Dimensions that must stay unique check their keys first
and raise ``JobFailed`` (naming the keys) instead of writing a broken table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.operators.merge import JobFailed, conflicting_keys, fail_if_any, surrogate_keys, upsert_strict
from currant.operators.nested import zip_explode
from currant.plans.common import Loaded, run_timestamp
from currant.plans.staging import AP, version_programs

# Labels of the work-program status codes; any other code is "in progress".
STATE_LABELS = {
    "AC": "одобрено",
    "AR": "архив",
    "EX": "на экспертизе",
    "RE": "на доработке",
}
OTHER_STATE_LABEL = "в работе"

# Declared widths of the editor dimension, in characters.
EDITOR_WIDTHS = {"username": 50, "first_name": 50, "last_name": 50, "email": 50, "isu_number": 6}
EDITOR_FIELDS = ["username", "first_name", "last_name", "email", "isu_number"]
UNIT_TITLE_WIDTH = 100


def state_label(code: Column) -> Column:
    expr = F
    for k, v in STATE_LABELS.items():
        expr = expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit(OTHER_STATE_LABEL))


def unit_programs(units: DataFrame) -> DataFrame:
    """Staged unit rows with their program object parsed."""
    return units.select("fak_id", "fak_title", J.object_fields("wp_list", J.UNIT_PROGRAM).alias("p"))


def editor_tuples(units: DataFrame) -> DataFrame:
    """One row per editor element of the staged unit listing."""
    return (unit_programs(units).select(F.explode("p.editors").alias("e"))
            .select(J.as_integer("e.id").alias("id"),
                    *[F.col(f"e.{c}").alias(c) for c in EDITOR_FIELDS]))


def _over_width(widths: dict[str, int]) -> Column:
    cond = F.lit(False)
    for c, w in widths.items():
        cond = cond | F.coalesce(F.length(c) > w, F.lit(False))
    return cond


def build_editors(units: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Editor dimension upserted by id from distinct editor tuples.

    Over-width tuples (and tuples without an id) go to quarantine; if an id
    still has two different tuples the job fails naming the ids.
    """
    tuples = editor_tuples(units).distinct()
    bad = _over_width(EDITOR_WIDTHS) | F.col("id").isNull()
    good = tuples.where(~bad)
    fail_if_any(conflicting_keys(good, ["id"]), "editor ids with conflicting attributes", "id")
    return Loaded(upsert_strict(target, good, ["id"]), tuples.where(bad))


def state_codes(versions: DataFrame) -> DataFrame:
    """Distinct non-NULL status codes with their labels; no label rule applied yet."""
    statuses = J.elements("wp_in_academic_plan", "array<struct<status:string>>")
    return (versions.select(F.explode(statuses).alias("e"))
            .select(F.col("e.status").alias("cop_state"))
            .where(F.col("cop_state").isNotNull()).distinct()
            .withColumn("state_name", state_label(F.col("cop_state"))))


def build_states(versions: DataFrame, strict: bool = True) -> DataFrame:
    """Status dimension rebuilt from the distinct status codes of all versions,
    numbered 1, 2, ... in code-point order of the code.

    Two codes may not share a label, so at most five codes pass (four named
    codes and one other): that bounds the table, which is returned as a local one.  With ``strict=False`` the
    rule is not enforced, every code keeps its own row, and joins are left to
    the optimizer's measured sizes.
    """
    codes = state_codes(versions)
    if not strict:
        return surrogate_keys(codes, [F.col("cop_state")]).select(
            F.col("id").cast("int").alias("id"), "cop_state", "state_name")
    # One row for each label, and there are five labels.
    labels = codes.groupBy("state_name").agg(F.count("*").alias("codes"), F.min("cop_state").alias("cop_state")).collect()
    shared = sorted(r.state_name for r in labels if r.codes > 1)
    if shared:
        raise JobFailed(f"status codes share a label: state_name {', '.join(shared)}")
    ordered = sorted((r.cop_state, r.state_name) for r in labels)
    return versions.sparkSession.createDataFrame([(n, *state) for n, state in enumerate(ordered, 1)],
                                                 "id int, cop_state string, state_name string")


def program_states(versions: DataFrame, states: DataFrame) -> DataFrame:
    """The status ids of every program, without the unit lookup of full program rows."""
    st = states.select(F.col("id").alias("wp_status"), "cop_state")
    return (version_programs(versions).select("wp_id", "status").distinct()
            .join(st, F.col("status") == F.col("cop_state")).select("wp_id", "wp_status"))


def build_units(units: DataFrame, plan_descriptions: DataFrame,
                target: DataFrame | None = None) -> Loaded:
    """Unit dimension: one row per unit with the smallest integer faculty id of
    the descriptions whose faculty name equals the unit title exactly."""
    titled = units.select(F.col("fak_id").alias("id"), F.col("fak_title").alias("unit_title")).distinct()
    fail_if_any(conflicting_keys(titled, ["id"]), "units with several titles", "id")
    faculty = (plan_descriptions
               .select("faculty_name", J.as_int("faculty_id").alias("faculty_id"))
               .where(F.col("faculty_name").isNotNull() & F.col("faculty_id").isNotNull())
               .groupBy("faculty_name").agg(F.min("faculty_id").alias("faculty_id")))
    rows = (titled.join(faculty, titled.unit_title == faculty.faculty_name, "left")
            .select("id", "unit_title", "faculty_id"))
    bad = F.coalesce(F.length("unit_title") > UNIT_TITLE_WIDTH, F.lit(False))
    return Loaded(upsert_strict(target, rows.where(~bad), ["id"]), rows.where(bad))


def build_plans(details: DataFrame, run_ts) -> DataFrame:
    """One plan row per field of study of each stored detail, stamped with the run."""
    return (details.select("ap_isu_id", "on_check", "laboriousness",
                           F.explode(J.elements(AP, J.FIELDS_OF_STUDY)).alias("f"))
            .select(F.col("ap_isu_id").alias("app_isu_id"), "on_check", "laboriousness",
                    J.as_int("f.year").alias("year"),
                    F.col("f.qualification").alias("qualification"),
                    run_timestamp(run_ts).alias("update_ts")))


def build_work_programs(versions: DataFrame, units: DataFrame, states: DataFrame, run_ts,
                        stamp: str = "run") -> DataFrame:
    """Work-program rows of every staged version, with title and unit looked up
    by discipline code and the status id.

    Both sides are made distinct before the code join, which cuts the many
    repeated versions down to distinct program variants first.  Every row is
    stamped with the run time; ``stamp="source"`` keeps each version's
    staging time instead, so trends follow the real staging history.
    """
    keep = ["update_ts"] if stamp == "source" else []
    progs = (version_programs(versions)
             .select("wp_id", "discipline_code", F.col("description").alias("wp_description"), "status", *keep)
             .distinct())
    listed = (unit_programs(units)
              .select(F.col("fak_id").alias("unit_id"), F.col("p.title").alias("wp_title"),
                      F.col("p.discipline_code").alias("unit_code"))
              .where(F.col("unit_code").isNotNull()).distinct())
    st = states.select(F.col("id").alias("wp_status"), F.col("cop_state"))
    joined = (progs.join(listed, progs.discipline_code == listed.unit_code, "left")
              .join(st, F.col("status") == F.col("cop_state"), "left"))
    cols = ["wp_id", "discipline_code", "wp_title", "wp_status", "unit_id", "wp_description"]
    if stamp == "source":
        return joined.select(*cols, "update_ts").distinct()
    return joined.select(*cols).distinct().withColumn("update_ts", run_timestamp(run_ts))


def build_wp_editor(units: DataFrame) -> DataFrame:
    """One (program, editor) link per editor element; duplicates kept."""
    return (unit_programs(units)
            .select(J.as_integer("p.id").alias("wp_id"), F.explode("p.editors").alias("e"))
            .select("wp_id", J.as_integer("e.id").alias("editor_id")))


def _link_sides(versions: DataFrame, pairing: str = "positional") -> tuple[DataFrame, DataFrame]:
    """Surviving (plan, program) pairs and (plan, field) elements.

    With ``pairing="all"`` every program of a version pairs with every field
    of the same version, and the plan key is the version itself.
    """
    if pairing == "all":
        v = versions.select(
            F.sha2(F.concat_ws("|", F.col("id").cast("string"), F.col(AP), F.col("wp_in_academic_plan"),
                               F.col("update_ts").cast("string")), 256).alias("plan_id"),
            J.elements(AP, J.FIELDS_OF_STUDY).alias("fields"),
            J.elements("wp_in_academic_plan", J.PLAN_PROGRAMS).alias("progs"))
        pairs = (v.select("plan_id", F.explode("progs").alias("p"))
                 .select("plan_id", J.as_integer("p.id").alias("wp_id")).where(F.col("wp_id").isNotNull()))
        fields = (v.select("plan_id", F.explode("fields").alias("f"))
                  .select("plan_id", J.as_integer("f.ap_isu_id").alias("up_id"))
                  .where(F.col("up_id").isNotNull()))
        return pairs, fields
    v = versions.select(
        F.col("id").alias("plan_id"),
        J.elements(AP, J.FIELDS_OF_STUDY).alias("fields"),
        J.elements("wp_in_academic_plan", J.PLAN_PROGRAMS).alias("progs"))
    pairs = (zip_explode(v, "progs", "fields", keep=["plan_id"])
             .select("plan_id", J.as_integer("progs.id").alias("wp_id"),
                     J.as_integer("fields.ap_isu_id").alias("ap"))
             .where(F.col("wp_id").isNotNull() & F.col("ap").isNotNull())
             .select("plan_id", "wp_id"))
    fields = (v.select("plan_id", F.explode("fields").alias("f"))
              .select("plan_id", J.as_integer("f.ap_isu_id").alias("up_id")))
    return pairs, fields


def build_wp_plan(versions: DataFrame, pairing: str = "positional") -> DataFrame:
    """Links of work programs to fields of study.

    Within each version the i-th program pairs with the i-th field of study
    (the shorter list padded with NULL); pairs with both ids survive.  Each
    surviving program then links to every field of study of every version of
    the same plan, duplicates kept.  This is an equi-join on the plan id.
    ``pairing="all"`` links every program of a version to every field of
    study of that version instead.
    """
    pairs, fields = _link_sides(versions, pairing)
    return pairs.join(fields, "plan_id").select("wp_id", "up_id")


def wp_plan_link_counts(versions: DataFrame, pairing: str = "positional") -> DataFrame:
    """The program-to-field links with their multiplicity, without building
    them: per plan, a program's pair count times a field's element count,
    summed over plans.  Equals ``build_wp_plan(...).groupBy(wp_id, up_id).count()``
    while a plan with many versions contributes one row per distinct pair
    instead of versions squared."""
    pairs, fields = _link_sides(versions, pairing)
    p = pairs.groupBy("plan_id", "wp_id").agg(F.count(F.lit(1)).alias("_p"))
    f = fields.groupBy("plan_id", "up_id").agg(F.count(F.lit(1)).alias("_f"))
    return (p.join(f, "plan_id").groupBy("wp_id", "up_id")
            .agg(F.sum(F.col("_p") * F.col("_f")).alias("links")))
