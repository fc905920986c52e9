"""Fetches the details of staged plans run by run, and lands every response once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.sources.fetch import PLAN_DETAIL_PATH
from currant.sources.store import Warehouse

LANDED = "run_date date, request_id bigint, path string, status_code int, body string, answered boolean"


def _answers(status: Column, body: Column, request_id: Column) -> Column:
    """Whether a response is the requested plan's detail; otherwise the next run asks again."""
    usable = (status == 200) & J.is_valid_json(body) & J.is_json_object(body)
    return F.coalesce(usable & (J.as_integer(F.from_json(body, "struct<id:string>")["id"]) == request_id), F.lit(False))


def fetch_plan_details(plan_ids: DataFrame, responses: DataFrame, warehouse: Warehouse, table: str = "plan_details_landed") -> DataFrame:
    """Request, in each run, every plan that no earlier run answered; return all that the landing table holds.

    ``responses`` (``request_id``, ``fetch_ts``, ``status_code``, ``body``)
    stands for the API: a day's first response answers that day's request, and
    a plan without one can't be requested that day.  Each run lands as one part
    under its date, so a run that is repeated, also after a stop, lands nothing
    twice.  The landing table keeps whether a response was an answer, so later
    runs don't parse its bodies again.
    """
    spark = plan_ids.sparkSession
    schema = spark.createDataFrame([], LANDED).schema
    prefix, suffix = PLAN_DETAIL_PATH
    received = responses.where("fetch_ts is not null and request_id is not null")
    last_run = "0001-01-01"
    while True:
        after = F.lit(last_run).cast("date")
        answered = warehouse.read(table, schema).where((F.col("run_date") <= after) & F.col("answered")).select("request_id")
        asked = plan_ids.select(F.col("id").alias("request_id")).join(answered, "request_id", "left_anti")
        open_requests = received.join(asked, "request_id", "left_semi")
        # Runs in which nothing is left to ask are passed over.
        day = open_requests.where(F.to_date("fetch_ts") > after).agg(F.min(F.to_date("fetch_ts"))).first()[0]
        if day is None:
            return warehouse.read(table, schema).drop("answered")
        today = open_requests.where((F.col("fetch_ts") >= F.lit(day)) & (F.col("fetch_ts") < F.lit(day + dt.timedelta(days=1))))
        first = F.min(F.struct("fetch_ts", F.col("body").isNull(), "body", "status_code"))
        sent = (today.groupBy("request_id").agg(first.alias("first"))
                .select(F.lit(day).alias("run_date"), "request_id", F.concat(F.lit(prefix), F.col("request_id").cast("string"), F.lit(suffix)).alias("path"),
                        F.col("first.status_code").alias("status_code"), F.col("first.body").alias("body")))
        warehouse.append(table, sent.withColumn("answered", _answers(F.col("status_code"), F.col("body"), F.col("request_id"))), f"{day:%Y%m%d}")
        last_run = day.isoformat()
