"""Helpers shared by the jobs: run timestamps and load results."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Credits that a plan of each degree level must have.
EXPECTED_CREDITS = {"bachelor": 240, "master": 120}


@dataclass
class Loaded:
    """What a load produces: the rows to store and the rows it set aside."""
    rows: DataFrame
    quarantine: DataFrame | None = None


def run_timestamp(run_ts) -> Column:
    """A run time as a wall-clock timestamp column (no zone)."""
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp_ntz")
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def following_run(fetches: DataFrame, hour: int = 4) -> Column:
    """The detail-layer run that follows the latest landed fetch: the next day
    at ``hour`` o'clock.  Computed by the cluster as a scalar subquery, so a
    rebuild of old intake gets a repeatable stamp."""
    latest = fetches.select(F.max("fetch_ts"))
    return (F.date_trunc("DAY", latest.scalar()) + F.expr(f"INTERVAL 1 DAY")
            + F.expr(f"INTERVAL {int(hour)} HOURS")).cast("timestamp_ntz")


def run_date(ts: Column) -> Column:
    """A fetch run is identified by the calendar date of its fetch time."""
    return F.to_date(ts)


def zoned_stamp(ts: Column, zone: str = "Europe/Moscow") -> Column:
    """A UTC wall-clock time as wall-clock time in ``zone`` (no zone kept)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))
