"""Incremental-load building blocks: change detection, upserts and keys.

All of them are set operations (anti and semi joins, unions, aggregates), so
they shuffle on the key once and never pull a table into one process.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition where NULL equals NULL on every column."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def new_versions(history: DataFrame | None, batch: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``batch`` whose values on ``cols`` match no stored row (NULL equals NULL)."""
    if history is None:
        return batch
    h = history.select(*cols).distinct()
    return batch.join(h, null_safe_on(batch, h, cols), "left_anti")


def new_keys(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-if-absent: rows of ``batch`` whose key is not stored yet."""
    if target is None:
        return batch
    return batch.join(target.select(*keys).distinct(), keys, "left_anti")


def last_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order``.

    ``max_by`` over a struct aggregates partially on the map side, so a hot
    key is combined before the shuffle instead of landing whole in one task.
    """
    value_cols = [c for c in batch.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    ordering = F.struct(*[F.col(c) for c in order])
    return (batch.groupBy(*keys)
            .agg(F.max_by(packed, ordering).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols]))


def first_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is smallest by ``order``."""
    value_cols = [c for c in batch.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    ordering = F.struct(*[F.col(c) for c in order])
    return (batch.groupBy(*keys)
            .agg(F.min_by(packed, ordering).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols]))


def upsert_last(target: DataFrame | None, batch: DataFrame, keys: list[str],
                order: list[str]) -> DataFrame:
    """Upsert where the latest arrival wins and untouched keys stay.

    The arrival columns in ``order`` are kept in the table, so replaying an
    older batch never overwrites a newer row: the union is reduced with the
    same ``last_per_key`` as the batch itself, which makes the upsert
    idempotent and independent of how runs are split.
    """
    newest = last_per_key(batch, keys, order)
    if target is None:
        return newest
    return last_per_key(target.select(*newest.columns).unionByName(newest), keys, order)


def upsert_strict(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Set-based upsert of distinct rows: incoming rows replace stored rows of
    the same key, other stored rows stay.  Callers check first that no key has
    two different incoming rows (see ``conflicting_keys``)."""
    rows = batch.distinct()
    if target is None:
        return rows
    kept = target.select(*rows.columns).join(rows.select(*keys), keys, "left_anti")
    return kept.unionByName(rows)


def conflicting_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL keys carried by more than one distinct row."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (rows.distinct().where(not_null).groupBy(*keys).count()
            .where(F.col("count") > 1).select(*keys))


def surrogate_keys(df: DataFrame, order: list[Column], name: str = "id") -> DataFrame:
    """Number rows 1, 2, ... in ``order``.  Meant for small dimensions only:
    the window has no partition, so every row goes to one task."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


class JobFailed(RuntimeError):
    """A job refused to write because its input breaks a rule of the target."""


def fail_if_any(offenders: DataFrame, what: str, key: str) -> None:
    """Raise ``JobFailed`` naming every offending key if there are any."""
    found = [r[0] for r in offenders.select(key).distinct().orderBy(key).collect()]
    if found:
        raise JobFailed(f"{what}: {key} {', '.join(map(str, found))}")
