"""Approximate distinct counts stay within max(1, 5%) of the exact counts."""

from pyspark.sql import functions as F

from currant import jobs
from currant.plans.insights import approx_editors_per_unit
from currant.plans.history import editor_observations
from currant.sources.intake import read_intake


def _within(approx, exact):
    return abs(approx - exact) <= max(1, 0.05 * exact)


def test_approx_state_counts(spark, sf001):
    approx = {(r.up_id, r.state_name): (r.approx_state_count, r.annotated)
              for r in jobs.approx_state_counts(spark, sf001).collect()}
    exact = {(r.up_id, r.state_name): (r.state_count, r.annotated)
             for r in jobs.mart_plan_wp_status(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, (a, ann) in approx.items():
        assert _within(a, exact[k][0]) and ann == exact[k][1]


def test_approx_unmarked_count(spark, sf001):
    a = jobs.approx_unmarked_count(spark, sf001).first()[0]
    e = jobs.report_unmarked_count(spark, sf001).first()[0]
    assert _within(a, e) and (a == 0) == (e == 0)


def test_approx_editors_per_unit(spark, sf001):
    uf = read_intake(spark, sf001, "unit_fetches")
    approx = {r.fak_id: r.editors for r in approx_editors_per_unit(uf).collect()}
    from currant.functions import jsontext as J
    ok = uf.where(F.col("wp_list").isNotNull() & J.is_valid_json("wp_list"))
    exact = {r.fak_id: r.n for r in ok.select(
        "fak_id", F.explode(J.object_fields("wp_list", J.UNIT_PROGRAM)["editors"]).alias("e"))
        .select("fak_id", J.as_integer("e.id").alias("id")).where("id is not null")
        .groupBy("fak_id").agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)
