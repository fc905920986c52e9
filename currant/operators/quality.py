"""Warehouse rules as checks: unique keys and declared column widths.

Instead of an index rejecting an insert, the rules report the rows that
break them, so a load can quarantine them or fail before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(rows: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL key values carried by more than one distinct row (NULL keys
    never collide), with the number of distinct rows involved."""
    return (rows.distinct().where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                    F.lit("unique").alias("rule"), F.col(key).cast("string").alias("value"), "rows"))


def width_violations(rows: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """Values longer than their column's declared width in characters, with
    the number of distinct rows carrying each; all columns in one pass."""
    checks = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                                F.lit(w).alias("width")) for c, w in widths.items()])
    return (rows.distinct().select(F.explode(checks).alias("c"))
            .where(F.length("c.value") > F.col("c.width"))
            .groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", F.lit("max_length").alias("rule"),
                    "value", "rows"))
