"""Parallel fetching of API responses into a response table.

The caller supplies ``transport(path) -> (status_code, body)``; requests are
spread over a bounded number of partitions, so the API sees at most that many
concurrent callers, and each call is stamped with its own fetch time.
``fetch_landed`` writes the responses once and reads them back, so that neither
a second action nor a rerun calls the API again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from currant.functions import jsontext as J
from currant.sources.store import Warehouse

RESPONSE_SCHEMA = "request_key string, path string, fetch_ts timestamp_ntz, status_code int, body string"

PLAN_DETAIL_PATH = ("/api/academicplan/detail/", "?format=json")
MARKUP_PATH = ("/api/workprogram/items_isu/", "?format=json")


SOURCE_ZONE = "Europe/Moscow"


def fetch(requests: DataFrame, transport: Callable[[str], tuple[int, str]],
          partitions: int = 8, zone: str = SOURCE_ZONE) -> DataFrame:
    """Call ``transport`` for every (request_key, path) row, in ``partitions``
    parallel tasks, and return the responses.  Fetch times are wall-clock
    times in ``zone``, the zone the landed intake uses."""

    def call_all(batches):
        import datetime as dt
        from zoneinfo import ZoneInfo

        import pandas as pd
        tz = ZoneInfo(zone)
        for batch in batches:
            out = {"request_key": [], "path": [], "fetch_ts": [], "status_code": [], "body": []}
            for key, path in zip(batch["request_key"], batch["path"]):
                stamp = dt.datetime.now(tz).replace(tzinfo=None)
                status, body = transport(path)
                out["request_key"].append(key)
                out["path"].append(path)
                out["fetch_ts"].append(stamp)
                out["status_code"].append(int(status))
                out["body"].append(body)
            yield pd.DataFrame(out)

    reqs = requests.select(F.col("request_key").cast("string"), "path")
    return reqs.repartition(partitions).mapInPandas(call_all, RESPONSE_SCHEMA)


def fetch_landed(requests: DataFrame, transport: Callable[[str], tuple[int, str]], warehouse: Warehouse,
                 table: str, run_id: str, partitions: int = 8, zone: str = SOURCE_ZONE) -> DataFrame:
    """``fetch`` the requests, land the responses in ``table`` as the part of
    run ``run_id``, and return what the table holds.  A run that has landed calls nothing."""
    warehouse.append(table, fetch(requests, transport, partitions, zone), run_id)
    return warehouse.read(table)


def plan_detail_requests(versions: DataFrame, stored_details: DataFrame | None = None,
                         min_id: int = 7220) -> DataFrame:
    """Detail requests for staged plans above ``min_id`` that have no stored
    detail yet: the anti join runs before any call, so nothing stored is
    fetched again."""
    ids = versions.where(F.col("id") > min_id).select("id").distinct()
    if stored_details is not None:
        ids = ids.join(stored_details.select("id"), "id", "left_anti")
    prefix, suffix = PLAN_DETAIL_PATH
    return ids.select(F.col("id").cast("string").alias("request_key"),
                      F.concat(F.lit(prefix), F.col("id").cast("string"), F.lit(suffix)).alias("path"))


def markup_requests(worklist: DataFrame) -> DataFrame:
    """Markup requests for the discipline codes of a worklist."""
    prefix, suffix = MARKUP_PATH
    codes = worklist.where(F.col("discipline_code").isNotNull()).select("discipline_code").distinct()
    return codes.select(F.col("discipline_code").cast("string").alias("request_key"),
                        F.concat(F.lit(prefix), F.col("discipline_code").cast("string"), F.lit(suffix))
                        .alias("path"))


def page_requests(pages: DataFrame, prefix: str) -> DataFrame:
    """Requests for the pages planned by ``responses.plan_pages``."""
    return pages.select(F.col("page").cast("string").alias("request_key"),
                        F.concat(F.lit(prefix), F.col("page").cast("string")).alias("path"))


def assessment_counts(assessment_pages: DataFrame) -> DataFrame:
    """The record count announced by the first page of the latest assessment run."""
    first = assessment_pages.where((F.col("page") == 1) & F.coalesce(J.is_valid_json("body"), F.lit(False)))
    counts = first.select("fetch_ts", J.as_integer(F.from_json("body", "struct<count:string>")["count"]).alias("count"))
    return counts.agg(F.max_by("count", "fetch_ts").alias("count"))
