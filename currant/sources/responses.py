"""Response tables: the API's paged, nested and detail responses as rows.

A response table holds one row per request: ``request_key``, ``fetch_ts``
and the ``body`` text (plus a page number for paged endpoints).  These scans
turn bodies into the row shapes the staging loads read, so landing an API
run and staging it are separate, repeatable steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.functions import jsontext as J

PAGE_SIZE = 10


def request_path(prefix: str, key: Column, suffix: str = "") -> Column:
    """The request path for a key, e.g. ``/api/academicplan/detail/<id>?format=json``."""
    return F.concat(F.lit(prefix), key.cast("string"), F.lit(suffix))


def plan_pages(counts: DataFrame, page_size: int = PAGE_SIZE, exact: bool = False) -> DataFrame:
    """One row per page to request for each endpoint's record ``count``.

    The source system requests pages 1 to ``count // page_size + 1``, which
    asks for one page past the end when the count is a multiple of the page
    size; ``exact=True`` requests only the pages that hold records.
    """
    n = F.col("count").cast("bigint")
    last = (F.ceil(n / page_size) if exact else F.floor(n / page_size) + 1).cast("int")
    return (counts.where(n.isNotNull() & (n >= 0))
            .withColumn("page", F.explode(F.when(last >= 1, F.sequence(F.lit(1), last))
                                          .otherwise(F.array().cast("array<int>"))))
            .drop("count"))


def scan_pages(pages: DataFrame, record_schema: str) -> DataFrame:
    """One row per element of each page's ``results`` array, with the page and
    the element's place on it as arrival order.  A page without results, or
    with a malformed body, yields no rows."""
    ok = pages.where(F.coalesce(J.is_valid_json("body") & J.is_json_object("body"), F.lit(False)))
    parsed = F.from_json("body", f"struct<results:array<{record_schema}>>")["results"]
    keep = [c for c in pages.columns if c != "body"]
    return (ok.select(*keep, F.posexplode(parsed).alias("position", "record")))


def scan_nested(responses: DataFrame, parent_fields: list[str], child: str) -> DataFrame:
    """An unpaged array of parents to one row per child.

    Parent scalars repeat on every child row; the child stays JSON text with
    its place in the parent's list.  A parent with no children gives one row
    with NULL position and child, so empty parents stay visible.
    """
    parent_schema = ",".join(f"{f}:string" for f in parent_fields)
    schema = f"array<struct<{parent_schema},{child}:array<string>>>"
    parents = responses.select(*[c for c in responses.columns if c != "body"],
                               F.explode(J.elements("body", schema)).alias("p"))
    keep = [c for c in responses.columns if c != "body"]
    return parents.select(*keep, *[F.col(f"p.{f}").alias(f) for f in parent_fields],
                          F.posexplode_outer(f"p.{child}").alias("position", child))


def lookup_details(keys: DataFrame, responses: DataFrame, key: str, schema: str) -> DataFrame:
    """One parsed detail object per worklist key; a repeated key repeats its
    row and a key without a usable response gives nothing."""
    ok = responses.where((F.col("status_code") == 200)
                         & F.coalesce(J.is_valid_json("body") & J.is_json_object("body"), F.lit(False)))
    return keys.join(ok.select(F.col("request_key").alias(key), "fetch_ts", "body"), key).select(
        *keys.columns, "fetch_ts", F.from_json("body", schema).alias("detail"))
