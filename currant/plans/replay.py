"""The dashboard's figures as they stood after each fetch run.

A figure is the sum of what every program or plan adds to it.  Only the change
of that amount from one observation to the next is kept, so a run's figures
are running totals of all changes up to it, and nothing is repeated for runs
in which an entity didn't change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.plans.common import EXPECTED_CREDITS, run_date
from currant.plans.history import program_elements
from currant.plans.reports import share
from currant.plans.staging import AP, valid_object

PLAN_STATE = f"struct<id:string,on_check:string,laboriousness:string,{AP}:array<struct<year:string,qualification:string>>>"


def daily_changes(observations: DataFrame, key: str, order: list[str], amounts: dict[str, Column]) -> DataFrame:
    """By how much each day changes the sum of ``amounts`` over all keys' latest
    observations.  A day's last observation by ``order`` counts, and stays until the next."""
    daily = (observations.groupBy(key, run_date(F.col("fetch_ts")).alias("day"))
             .agg(F.max_by(F.struct(*[F.coalesce(a.cast("bigint"), F.lit(0)).alias(n) for n, a in amounts.items()]), F.struct(*order)).alias("now")))
    before = F.lag("now").over(Window.partitionBy(key).orderBy("day"))
    return (daily.withColumn("before", before)
            .groupBy("day").agg(*[F.sum(F.col("now")[n] - F.coalesce(F.col("before")[n], F.lit(0))).alias(n) for n in amounts]))


def dashboard_by_run(plan_fetches: DataFrame, plan_detail_responses: DataFrame, year: int) -> DataFrame:
    """Annotated and approved programs, and verified and wrongly loaded plans of
    one year, counted after each run from the latest known state of everything."""
    programs = daily_changes(program_elements(plan_fetches), "wp_id", ["fetch_ts", "page", "position", "pos"], {
        "programs": F.lit(1), "annotated": F.length("description") > 0, "approved": F.col("status") == "AC"})
    usable = (F.col("status_code") == 200) & F.coalesce(valid_object(), F.lit(False))
    plans = (plan_detail_responses.where(usable).select("fetch_ts", "body", F.from_json("body", PLAN_STATE).alias("p"))
             .withColumn("plan_id", J.as_integer("p.id")).where(F.col("plan_id").isNotNull())
             .withColumn("fields", F.filter(F.col("p")[AP], lambda f: J.as_int(f["year"]) == year)))
    levels = [F.lit(level) for level, credits in EXPECTED_CREDITS.items()]
    met = F.filter(F.array(*[F.when(J.as_int("p.laboriousness") == credits, level) for level, credits in zip(levels, EXPECTED_CREDITS.values())]), lambda x: x.isNotNull())
    right = F.filter("fields", lambda f: F.array_contains(met, f["qualification"]))
    fields = F.coalesce(F.size("fields"), F.lit(0))
    details = daily_changes(plans, "plan_id", ["fetch_ts", "body"], {
        "plan_fields": fields, "verified": F.when(F.col("p.on_check") == "verified", fields), "incorrect": fields - F.coalesce(F.size(right), F.lit(0))})
    runs = plan_fetches.select(run_date(F.col("fetch_ts")).alias("day")).distinct().withColumn("is_run", F.lit(True))
    # One row for each day.
    counts = ["programs", "annotated", "approved", "plan_fields", "verified", "incorrect"]
    so_far = Window.orderBy("day")
    totals = (programs.join(details, "day", "full").join(runs, "day", "full")
              .select(F.col("day").alias("run_date"), "is_run", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in counts])
              .where("is_run"))
    return totals.select("run_date", "programs", "annotated", share("annotated", "programs").alias("annotation_share"),
                         "approved", share("approved", "programs").alias("approval_share"),
                         "plan_fields", "verified", share("verified", "plan_fields").alias("verified_share"),
                         "incorrect", share("incorrect", "plan_fields").alias("incorrect_share"))
