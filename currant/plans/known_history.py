"""The history of plans as it was known on each landing day.

Records land late, so a plan's past may change after it was reported.  Each
landing is compared with what was known before, and only the intervals that it
opens or closes are written.  So nothing known earlier is ever altered, and
any earlier report can be reproduced.

Three tables grow with each landing: the observations (which payload a plan had
at which fetch), the payloads by digest, and the events (from which landing day
on an interval is known, or no longer).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from currant.operators.history import scd2
from currant.plans.common import run_date
from currant.plans.history import RECORD_ORDER
from currant.plans.staging import AP, WP, payload_digest, valid_plan_records
from currant.sources.store import Warehouse

OBSERVATIONS, PAYLOADS, EVENTS, LANDINGS = (f"known_plan_{t}" for t in ("observations", "payloads", "events", "landings"))
#: Comes before every landing day.
EARLIEST = dt.date(1000, 1, 1)
INTERVAL = ["id", "digest", "valid_from", "valid_to"]


def _changed_plans(before: DataFrame, landed: DataFrame) -> DataFrame:
    """Ids of plans whose history a landing changes: not those that were only
    fetched again, later than ever before and with the payload they had."""
    order = F.struct(*RECORD_ORDER)
    last = before.groupBy("id").agg(F.max(order).alias("last"), F.max_by("digest", F.struct(*RECORD_ORDER, "digest")).alias("payload"))
    new = landed.groupBy("id").agg(F.min(order).alias("first"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    same = (F.col("first") > F.col("last")) & (F.col("least") == F.col("payload")) & (F.col("most") == F.col("payload"))
    return new.join(last, "id", "left").where(~F.coalesce(same, F.lit(False))).select("id")


def interval_events(observations: DataFrame, after: dt.date) -> DataFrame:
    """Intervals that the landing days later than ``after`` open or close: ``INTERVAL``, ``day`` and ``opened``."""
    days = (observations.groupBy("id").agg(F.array_sort(F.collect_set(F.greatest("landed", F.lit(after)))).alias("days")))
    known = (observations.join(days, "id").select("*", F.posexplode("days").alias("n", "day")).where(F.col("landed") <= F.col("day")))
    rows = scd2(known, ["id", "n"], RECORD_ORDER + ["digest"], ["digest"], "fetch_ts", carry=["days"]).select(*INTERVAL, "n", "days").distinct()
    series = Window.partitionBy(*INTERVAL).orderBy("n")
    rows = rows.select("*", F.lag("n").over(series).alias("last_n"), F.lead("n").over(series).alias("next_n"))
    day, day_after = F.try_element_at("days", F.col("n") + 1), F.try_element_at("days", F.col("n") + 2)
    opened = F.coalesce(F.col("last_n") != F.col("n") - 1, F.lit(True)) & (day > F.lit(after))
    closed = F.coalesce(F.col("next_n") != F.col("n") + 1, F.lit(True)) & day_after.isNotNull()
    events = F.array(F.when(opened, F.struct(day.alias("day"), F.lit(True).alias("opened"))),
                     F.when(closed, F.struct(day_after.alias("day"), F.lit(False).alias("opened"))))
    return rows.select(*INTERVAL, F.explode(events).alias("e")).where(F.col("e").isNotNull()).select(*INTERVAL, "e.day", "e.opened")


def extend_known_history(plan_fetches: DataFrame, warehouse: Warehouse) -> None:
    """Take in all landing days after the last one taken in.

    A landing day is the calendar date of ``received_ts``; take it in once it is
    over.  A run that was stopped can be repeated: each table gets one part for
    a landing, and the landing counts as taken in only when all are complete.
    """
    landings = warehouse.read(LANDINGS, _schema(plan_fetches, "day date"))
    after = landings.agg(F.max("day")).first()[0] or EARLIEST
    landed = run_date(F.col("received_ts"))
    latest = plan_fetches.where(landed > F.lit(after)).agg(F.max(landed)).first()[0]
    if latest is None:
        return
    label = f"{latest:%Y%m%d}"
    records = (valid_plan_records(plan_fetches.where((landed > F.lit(after)) & (landed <= F.lit(latest))))
               .select("id", *RECORD_ORDER, landed.alias("landed"), payload_digest(F.col("ap_key"), F.col("wp_key")).alias("digest"), "ap_key", "wp_key"))
    observed = records.groupBy("id", *RECORD_ORDER, "digest").agg(F.min("landed").alias("landed"))
    before = warehouse.read(OBSERVATIONS, observed.schema).where(F.col("landed") <= F.lit(after))
    warehouse.append(OBSERVATIONS, observed.join(before, ["id", *RECORD_ORDER, "digest"], "left_anti"), label)
    payloads = records.groupBy("id", "digest").agg(F.first("ap_key").alias(AP), F.first("wp_key").alias(WP), F.min("landed").alias("landed"))
    stored = warehouse.read(PAYLOADS, payloads.schema).where(F.col("landed") <= F.lit(after))
    warehouse.append(PAYLOADS, payloads.join(stored, ["id", "digest"], "left_anti"), label)

    observations = warehouse.read(OBSERVATIONS)
    is_new = F.col("landed") > F.lit(after)
    changed = _changed_plans(observations.where(~is_new), observations.where(is_new))
    warehouse.append(EVENTS, interval_events(observations.join(changed, "id", "left_semi"), after), label)
    warehouse.append(LANDINGS, plan_fetches.sparkSession.createDataFrame([(latest,)], "day date"), label)


def _schema(df: DataFrame, ddl: str):
    return df.sparkSession.createDataFrame([], ddl).schema


def known_history(warehouse: Warehouse) -> DataFrame:
    """Every interval of a plan's history with the landing days on which it was
    known: from ``known_from`` until before ``known_to``, NULL if it still is."""
    following = F.lead("day").over(Window.partitionBy(*INTERVAL).orderBy("day"))
    spans = warehouse.read(EVENTS).withColumn("known_to", following).where("opened").withColumnRenamed("day", "known_from")
    return spans.join(warehouse.read(PAYLOADS).drop("landed"), ["id", "digest"]).select("id", AP, WP, "valid_from", "valid_to", "known_from", "known_to")
