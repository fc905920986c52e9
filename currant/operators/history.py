"""Type 2 history: runs of unchanged values with validity intervals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2(observations: DataFrame, keys: list[str], order: list[str], values: list[str],
         start: str, carry: list[str] | None = None) -> DataFrame:
    """Collapse ordered observations into validity intervals.

    Per key, observations sorted by ``order`` whose ``values`` equal the
    previous observation's (NULL equals NULL) continue its interval; any
    change, including a return to an earlier value, starts a new one.
    ``valid_from`` is ``start`` of the interval's first observation,
    ``valid_to`` the next interval's ``valid_from`` (NULL for the last) and
    ``is_current`` marks the open interval.  ``carry`` columns come from the
    interval's first observation.  Windows are partitioned by key, so each
    key's history is one task's work and keys spread over the cluster.
    """
    carry = list(carry or [])
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
    first = F.lag(F.lit(1)).over(w).isNull()
    same = reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.lag(v).over(w)) for v in values])
    starts = observations.withColumn("_start", first | ~same).where("_start")
    return (starts.select(*keys, *values, *carry,
                          F.col(start).alias("valid_from"),
                          F.lead(F.col(start)).over(w).alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))
