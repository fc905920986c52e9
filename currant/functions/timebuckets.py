"""Time bucket labels for the dashboard trends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard grain names, English and the Russian names the dashboard offers.
GRAINS = {
    "minute": "minute", "Минута": "minute",
    "hour": "hour", "Час": "hour",
    "day": "day", "День": "day",
    "week": "week", "Неделя": "week",
}


def bucket_label(ts: Column, grain: str) -> Column:
    """Label of a wall-clock timestamp at a grain.

    minute 'yyyy-MM-dd HH:mm', hour 'yyyy-MM-dd HH', day 'yyyy-MM-dd', week
    'YYYY-WW' with the ISO week-year and ISO week.  The text is cut from the
    timestamp's own rendering, so the session time zone never shifts it.  An
    unknown grain gives NULL for every row, and labels sort in time order.
    """
    g = GRAINS.get(grain)
    text = ts.cast("timestamp_ntz").cast("string")
    if g == "minute":
        return F.substring(text, 1, 16)
    if g == "hour":
        return F.substring(text, 1, 13)
    if g == "day":
        return F.substring(text, 1, 10)
    if g == "week":
        return F.concat(F.extract(F.lit("YEAROFWEEK"), ts).cast("string"), F.lit("-"),
                        F.lpad(F.weekofyear(ts).cast("string"), 2, "0"))
    return F.lit(None).cast("string")
