"""Cumulative shares over time buckets.

A bucket's cumulative total is the number of rows up to its last timestamp.
Bucket labels rise with time, so that equals the running sum of per-bucket
counts in label order: rows are aggregated to buckets first (a partial,
map-side aggregation) and the window runs over buckets, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from currant.functions.timebuckets import bucket_label


def cumulative_counts(rows: DataFrame, ts: str, matched: dict[str, Column], grain: str,
                      by: list[str] | None = None) -> DataFrame:
    """Per bucket label (and per ``by`` group): cumulative ``total`` and, for
    each name in ``matched``, the cumulative number of rows that fulfil it.

    A NULL timestamp gives a NULL label that sorts after every other, so the
    NULL bucket holds the grand totals; an unknown grain gives one NULL bucket.
    """
    by = list(by or [])
    label = bucket_label(F.col(ts), grain).alias("time_interval")
    counts = {"total": F.count(F.lit(1)), **{name: F.count_if(fulfilled) for name, fulfilled in matched.items()}}
    buckets = rows.groupBy(*by, label).agg(*[count.alias(f"_{name}") for name, count in counts.items()])
    w = (Window.partitionBy(*by).orderBy(F.col("time_interval").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return buckets.select(*by, "time_interval", *[F.sum(f"_{name}").over(w).cast("bigint").alias(name) for name in counts])


def cumulative_share(rows: DataFrame, ts: str, matched: Column, grain: str,
                     by: list[str] | None = None) -> DataFrame:
    """``cumulative_counts`` of one condition, ``matched``, with ``share = matched / total``, in order."""
    by = list(by or [])
    return (cumulative_counts(rows, ts, {"matched": matched}, grain, by)
            .withColumn("share", (F.col("matched") / F.col("total")).cast("double"))
            .orderBy(*[F.col(c).asc_nulls_last() for c in by], F.col("time_interval").asc_nulls_last()))


def filled(c: str) -> Column:
    """A description counts as filled when it is neither NULL nor empty."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def running_counts(rows: DataFrame, ts: str, matched: Column) -> DataFrame:
    """Row-level running totals in time order: for every row, the number of
    rows and of matched rows whose timestamp is at most its own (equal
    timestamps share a value; NULL timestamps count after all others).

    A window over all rows would run in one task, so the window runs within
    each day and adds the totals of the earlier days, taken from a per-day
    aggregate that has one row per day.
    """
    flag = F.when(matched, 1).otherwise(0)
    day = F.coalesce(F.to_date(F.col(ts)).cast("string"), F.lit("~"))
    r = rows.withColumn("_day", day).withColumn("_m", flag)
    within = (Window.partitionBy("_day").orderBy(F.col(ts).asc_nulls_last())
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    r = r.withColumn("_n_in", F.count(F.lit(1)).over(within)).withColumn("_m_in", F.sum("_m").over(within))
    days = r.groupBy("_day").agg(F.count(F.lit(1)).alias("_n_day"), F.sum("_m").alias("_m_day"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = days.select("_day", F.coalesce(F.sum("_n_day").over(before), F.lit(0)).alias("_n_prior"),
                        F.coalesce(F.sum("_m_day").over(before), F.lit(0)).alias("_m_prior"))
    return (r.join(prior, "_day")
            .withColumn("running_total", (F.col("_n_prior") + F.col("_n_in")).cast("bigint"))
            .withColumn("running_matched", (F.col("_m_prior") + F.col("_m_in")).cast("bigint"))
            .drop("_day", "_m", "_n_in", "_m_in", "_n_prior", "_m_prior"))
