"""Fetches every page of a paged endpoint in each run, and lands every response once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.plans.common import run_date
from currant.plans.staging import valid_object
from currant.sources.responses import PAGE_SIZE
from currant.sources.store import Warehouse

ASSESSMENT_PATH = "/api/tools/?page="
LANDED = "run_date date, page int, path string, body string"


def pages_to_request(answers: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """``run_date`` and ``page`` of every request that a run makes, given the
    answer that each page would get.

    The first page announces how many records there are, but only roughly.  So a
    run asks for all pages that this number needs and goes on from there until a
    page is missing or names no next one."""
    body = F.from_json("body", "struct<count:string,next:string>")
    final = F.coalesce(valid_object() & body["next"].isNull(), F.lit(False))
    count = F.when(valid_object(), J.as_integer(body["count"]))
    seen = answers.select("run_date", "page", final.alias("final"), F.when(F.col("page") == 1, F.floor(count / page_size) + 1).alias("least"))
    least = F.greatest(F.coalesce(F.max("least"), F.lit(1)), F.lit(1))
    runs = (seen.groupBy("run_date").agg(least.alias("least"), F.array_sort(F.collect_list(F.struct("page", "final"))).alias("pages")))
    # Of the pages from ``least`` on, in order: how many follow each other, and the first of these that is final.
    onwards = F.filter("pages", lambda p: p["page"] >= F.col("least"))
    unbroken = F.filter(F.transform(onwards, lambda p, i: F.struct(p["page"].alias("page"), p["final"].alias("final"), (F.col("least") + i).alias("place"))),
                        lambda p: p["page"] == p["place"])
    finals = F.transform(F.filter(unbroken, lambda p: p["final"]), lambda p: p["page"].cast("long"))
    last = F.coalesce(F.array_min(finals), F.col("least") + F.size(unbroken))
    return runs.select("run_date", F.explode(F.sequence(F.lit(1), last.cast("int"))).alias("page"))


def fetch_assessment_pages(responses: DataFrame, warehouse: Warehouse, table: str = "assessment_pages_landed") -> DataFrame:
    """Request all assessment pages of every run that hasn't landed yet; return all that the landing table holds.

    ``responses`` (``fetch_ts``, ``page``, ``body``) stands for the API: a day's
    first response for a page answers that day's request.  A page that has none
    lands with a NULL body.  New runs land together as one part, so a fetch that
    was stopped leaves nothing behind and can be repeated.
    """
    schema = responses.sparkSession.createDataFrame([], LANDED).schema
    landed = warehouse.read(table, schema).select("run_date").distinct()
    answers = (responses.where("fetch_ts is not null and page >= 1").groupBy(run_date(F.col("fetch_ts")).alias("run_date"), "page")
               .agg(F.min(F.struct("fetch_ts", F.col("body").isNull(), "body")).alias("first"))
               .select("run_date", "page", "first.body").join(landed, "run_date", "left_anti"))
    latest = answers.agg(F.max("run_date")).first()[0]
    if latest is not None:
        sent = pages_to_request(answers).join(answers, ["run_date", "page"], "left")
        path = F.concat(F.lit(ASSESSMENT_PATH), F.col("page").cast("string"))
        warehouse.append(table, sent.select("run_date", "page", path.alias("path"), "body"), f"{latest:%Y%m%d}")
    return warehouse.read(table, schema)
