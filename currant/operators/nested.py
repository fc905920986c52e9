"""Array-to-rows operators beyond single built-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zip_explode(df: DataFrame, a: str, b: str, keep: list[str] | None = None) -> DataFrame:
    """Pair the elements of arrays ``a`` and ``b`` by position, one row per
    position up to the longer length, the shorter padded with NULL.

    A NULL array is taken as empty first, since one NULL input would make the
    whole zip NULL.  Columns ``a`` and ``b`` of the result hold the paired
    elements.
    """
    keep = list(keep or [])
    ta = df.schema[a].dataType
    tb = df.schema[b].dataType
    z = df.select(*keep, F.coalesce(F.col(a), F.array().cast(ta)).alias(a),
                  F.coalesce(F.col(b), F.array().cast(tb)).alias(b))
    return (z.select(*keep, F.explode(F.arrays_zip(a, b)).alias("_z"))
            .select(*keep, F.col(f"_z.{a}").alias(a), F.col(f"_z.{b}").alias(b)))
