"""Dashboard marts, built from the detail layer only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Degree levels as the dashboard shows them.
DEGREE_LABELS = {"master": "магистратура", "bachelor": "бакалавриат"}


def description_flag(c: str = "wp_description"):
    """1 when a description is present (an empty one counts), else 0."""
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.lit(1))


def mart_plan_workload(plans: DataFrame) -> DataFrame:
    """Distinct plan rows with the degree level relabelled."""
    q = F.col("qualification")
    label = (F.when(q == "master", F.lit(DEGREE_LABELS["master"]))
             .when(q == "bachelor", F.lit(DEGREE_LABELS["bachelor"])).otherwise(q))
    return plans.select("app_isu_id", "on_check", "laboriousness", "year",
                        label.alias("qualification"), "update_ts").distinct()


def mart_wp_status(wps: DataFrame, states: DataFrame) -> DataFrame:
    """Each program row with its status code, time stamp and description."""
    st = states.select(F.col("id").alias("_sid"), "cop_state")
    return (wps.join(st, wps.wp_status == st._sid)
            .select("wp_id", "update_ts", "cop_state", "wp_description"))


def mart_unit_wp_status(wps: DataFrame, states: DataFrame, units: DataFrame,
                        wp_editor: DataFrame, distinct: bool = False) -> DataFrame:
    """Editor count per program row, state, unit and description flag.

    Links multiply rows in the source definition; the same count comes from
    summing each program's number of non-NULL editor links, so links are
    counted per program first and never fan out in a shuffle.  With
    ``distinct=True`` a program's repeated links to one editor count once.
    """
    st = states.select(F.col("id").alias("_sid"), "state_name")
    u = units.select(F.col("id").alias("_uid"), "unit_title")
    if distinct:
        wp_editor = wp_editor.where(F.col("editor_id").isNotNull()).distinct()
    links = wp_editor.groupBy("wp_id").agg(F.count("editor_id").alias("_editors"))
    rows = (wps.join(st, wps.wp_status == st._sid)
            .join(u, F.col("unit_id") == u._uid, "left")
            .join(links, "wp_id", "left"))
    return (rows.groupBy("wp_id", "discipline_code", "wp_title", "state_name", "unit_title",
                         description_flag().cast("smallint").alias("description_flag"))
            .agg(F.coalesce(F.sum("_editors"), F.lit(0)).cast("int").alias("number_of_editors")))


def link_multiplicity(wp_up: DataFrame) -> DataFrame:
    """(wp_id, up_id, _ln): how many times each link occurs, from the link
    table itself or from link counts (a ``links`` column)."""
    if "links" in wp_up.columns:
        return wp_up.groupBy("wp_id", "up_id").agg(F.sum("links").alias("_ln"))
    return wp_up.groupBy("wp_id", "up_id").agg(F.count("*").alias("_ln"))


def mart_plan_wp_status(plans: DataFrame, wp_up: DataFrame, wps: DataFrame,
                        states: DataFrame, distinct: bool = False) -> DataFrame:
    """Per field of study and state: distinct discipline codes and annotated rows.

    Joined rows multiply (duplicate plan rows and links inflate
    ``annotated``).  ``wp_up`` is the link table or its counted form
    (``detail.wp_plan_link_counts``).  With ``distinct=True`` each plan and
    each link counts once, so ``annotated`` counts annotated program rows.
    Instead of materialising that product, plan rows and links are counted per
    key and the product of the counts weights each program's flag sum.  Flags
    are summed per discipline code first; the codes left are the distinct ones.
    """
    plan_n = plans.groupBy(F.col("app_isu_id").alias("up_id")).agg(F.count("*").alias("_pn"))
    link_n = link_multiplicity(wp_up)
    weight = F.lit(1) if distinct else F.col("_ln") * F.col("_pn")
    weights = link_n.join(plan_n, "up_id").select("wp_id", "up_id", weight.alias("_w"))
    st = states.select(F.col("id").alias("_sid"), "state_name")
    progs = (wps.join(st, wps.wp_status == st._sid)
             .groupBy("wp_id", "state_name", "discipline_code")
             .agg(F.sum(description_flag()).alias("_flags")))
    return (weights.join(progs, "wp_id")
            .groupBy("up_id", "state_name", "discipline_code")
            .agg(F.sum(F.col("_w") * F.col("_flags")).alias("_annotated"))
            .groupBy("up_id", "state_name")
            .agg(F.count("discipline_code").cast("int").alias("state_count"),
                 F.sum("_annotated").cast("int").alias("annotated")))
