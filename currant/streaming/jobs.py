"""Streaming jobs: plan versions, late landings and running counts.

Each job reads an intake table as a stream, keeps its progress in a
checkpoint, and writes to warehouse tables that make replays harmless:
versions are appended only when new; late rows and the keys whose counts a
batch changed are written once per batch id, and readers take each key's
latest batch.  The ``(spark, intake_dir)`` functions run a job until it has
caught up with the landed files and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from currant.functions import jsontext as J
from currant.operators.merge import last_per_key
from currant.plans.common import run_date
from currant.plans.staging import AP, WP, payload_digest, plan_records
from currant.session import scratch_path
from currant.sources.store import Warehouse
from currant.streaming.sources import intake_stream, run_until_caught_up

LATENESS_SECONDS = 3600
# Files per micro-batch: a backlog of landed files is worked off in bounded
# batches rather than one batch the size of the backlog.
FILES_PER_BATCH = 256

VERSION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField(AP, T.StringType()),
    T.StructField(WP, T.StringType()), T.StructField("update_ts", T.TimestampNTZType()),
    T.StructField("landed_ts", T.TimestampNTZType()), T.StructField("digest", T.StringType())])
TIME_SCHEMA = T.StructType([VERSION_SCHEMA[c] for c in ("id", "digest", "landed_ts", "update_ts")])


def _write_once(wh: Warehouse, name: str, batch_id: int, df: DataFrame) -> None:
    """Write a batch's output under its batch id, once."""
    part = f"{name}_batches/b={batch_id}"
    if not wh.exists(part):
        wh.replace(part, df)


# -- plan versions ------------------------------------------------------------

def stage_plan_versions(spark: SparkSession, intake_dir: str, wh: Warehouse, checkpoint: str) -> None:
    """Continuously stage new plan versions.

    Per micro-batch, each (id, payload) keeps its first-landed record (least
    received time, then least fetch time); payloads already stored are
    dropped by an anti join on the payload digest, so a replayed batch adds
    nothing.  Where a later batch holds a record that landed first after all
    (a tie in received time, or files out of order), only its times are
    written, to a table of their own that ``staged_versions`` consults.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        recs = plan_records(batch)
        _write_once(wh, "plan_quarantine", batch_id,
                    recs.where(~F.col("valid")).select(*batch.columns, "problem"))
        firsts = (recs.where("valid")
                  .groupBy("id", "ap_key", "wp_key")
                  .agg(F.min(F.struct("received_ts", "fetch_ts")).alias("_first"))
                  .select("id", F.col("ap_key").alias(AP), F.col("wp_key").alias(WP),
                          F.col("_first.fetch_ts").alias("update_ts"),
                          F.col("_first.received_ts").alias("landed_ts"))
                  .withColumn("digest", payload_digest(F.col(AP), F.col(WP))))
        stored = wh.read("plan_versions", VERSION_SCHEMA)
        new = firsts.join(stored.select("id", "digest"), ["id", "digest"], "left_anti")
        known = stored.select("id", "digest", F.struct("landed_ts", "update_ts").alias("_stored"))
        _write_once(wh, "plan_version_times", batch_id,
                    firsts.join(known, ["id", "digest"])
                    .where(F.struct("landed_ts", "update_ts") < F.col("_stored")).select(*TIME_SCHEMA.names))
        wh.append("plan_versions", new)

    run_until_caught_up(intake_stream(spark, intake_dir, "plan_fetches", FILES_PER_BATCH), process, checkpoint)


def staged_versions(wh: Warehouse) -> DataFrame:
    """The staged versions, each with the fetch time of its first-landed record."""
    times = (_read_batches(wh, "plan_version_times", TIME_SCHEMA).groupBy("id", "digest")
             .agg(F.min(F.struct("landed_ts", "update_ts")).alias("_first")))
    first = F.least(F.struct("landed_ts", "update_ts"), F.col("_first"))
    return (wh.read("plan_versions", VERSION_SCHEMA).join(times, ["id", "digest"], "left")
            .select("id", AP, WP, first["update_ts"].alias("update_ts")))


def stream_plan_versions(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Plan versions staged by the streaming job, as a fresh run leaves them."""
    root = scratch_path(spark, "stream-plan-versions")
    wh = Warehouse(spark, f"{root}/warehouse")
    stage_plan_versions(spark, intake_dir, wh, f"{root}/checkpoint")
    return staged_versions(wh)


# -- late landings ------------------------------------------------------------

MARK_SCHEMA = T.StructType([T.StructField("received_ts", T.TimestampNTZType()),
                            T.StructField("fetch_ts", T.TimestampNTZType())])


def earlier_maxima(landed: DataFrame) -> DataFrame:
    """Per received time, ``earlier``: the greatest fetch time among strictly smaller ones.

    Rows are reduced to one for each received time.  Windows then run within
    each second, over the seconds of each hour, and over the hours, so the
    clock bounds every window however many rows land together.
    """
    before = lambda order, *by: (Window.partitionBy(*by).orderBy(order)
                                 .rowsBetween(Window.unboundedPreceding, -1))
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("received_ts"))
    times = (landed.groupBy("received_ts").agg(F.max("fetch_ts").alias("_top"))
             .withColumn("_second", F.floor(us / 1_000_000)).withColumn("_hour", F.floor(us / 3_600_000_000)))
    seconds = times.groupBy("_hour", "_second").agg(F.max("_top").alias("_top"))
    hours = seconds.groupBy("_hour").agg(F.max("_top").alias("_top"))
    hours = hours.select("_hour", F.max("_top").over(before("_hour")).alias("_hours"))
    seconds = seconds.select("_hour", "_second", F.max("_top").over(before("_second", "_hour")).alias("_seconds"))
    return (times.withColumn("_times", F.max("_top").over(before("received_ts", "_hour", "_second")))
            .join(seconds, ["_hour", "_second"]).join(hours, "_hour")
            .select("received_ts", F.greatest("_times", "_seconds", "_hours").alias("earlier")))


def late_rows(rows: DataFrame, marks: DataFrame | None = None,
              lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Rows whose fetch time is below their watermark: the greatest fetch time
    among rows received strictly earlier, minus the allowed lateness.
    ``marks`` (received_ts, fetch_ts) stands for the rows of earlier batches."""
    landed = rows.select("received_ts", "fetch_ts")
    maxima = earlier_maxima(landed if marks is None else landed.unionByName(marks))
    lateness = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds))
    return (rows.join(maxima, "received_ts").where(F.col("fetch_ts") < F.col("earlier") - lateness)
            .select("id", "fetch_ts", "received_ts", "page", "position"))


def newest_marks(rows: DataFrame) -> DataFrame:
    """What later batches need of a batch, in two rows: the greatest fetch time
    at its last received time, and the greatest one before that.  The next
    batch may start with rows of that same received time."""
    newest = rows.select(F.max("received_ts")).scalar()
    return (rows.select("received_ts", "fetch_ts", (F.col("received_ts") == newest).alias("_newest"))
            .groupBy("_newest").agg(F.max("received_ts").alias("received_ts"), F.max("fetch_ts").alias("fetch_ts"))
            .select("received_ts", "fetch_ts"))


def divert_late_fetches(spark: SparkSession, intake_dir: str, wh: Warehouse, checkpoint: str,
                        lateness_seconds: int = LATENESS_SECONDS) -> None:
    """Write plan records that land behind the watermark to a late-data table.
    Two rows for each batch carry the greatest fetch times on to later ones."""
    def process(batch: DataFrame, batch_id: int) -> None:
        marks = _read_batches(wh, "late_marks", MARK_SCHEMA)
        _write_once(wh, "late_fetches", batch_id, late_rows(batch, marks, lateness_seconds))
        _write_once(wh, "late_marks", batch_id, newest_marks(batch))

    run_until_caught_up(intake_stream(spark, intake_dir, "plan_fetches", FILES_PER_BATCH), process, checkpoint)


def stream_late_fetches(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Plan records that landed behind the watermark, as the streaming job diverts them."""
    root = scratch_path(spark, "stream-late-fetches")
    wh = Warehouse(spark, f"{root}/warehouse")
    divert_late_fetches(spark, intake_dir, wh, f"{root}/checkpoint")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("fetch_ts", T.TimestampNTZType()),
                           T.StructField("received_ts", T.TimestampNTZType()),
                           T.StructField("page", T.IntegerType()), T.StructField("position", T.IntegerType())])
    return _read_batches(wh, "late_fetches", schema)


def _read_batches(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    """Every batch's output: the complete current version of each batch
    folder, so a batch rewritten after an interrupted write counts once."""
    paths = [p for t in wh.tables(f"{name}_batches") for p in wh.complete_paths(t)]
    if not paths:
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(*paths)


# -- running counts -----------------------------------------------------------

COUNT_ORDER = ["batch_id"]


def _append_updates(wh: Warehouse, name: str, updated: DataFrame, batch_id: int) -> None:
    """Land a batch's updated aggregate rows once, tagged with the batch id.
    Each batch writes only the keys it changed; readers take each key's row
    from the latest batch (see ``_current_counts``)."""
    _write_once(wh, name, batch_id, updated.withColumn("batch_id", F.lit(batch_id).cast("long")))


def _current_counts(wh: Warehouse, name: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    rows = _read_batches(wh, name, schema)
    return last_per_key(rows, keys, COUNT_ORDER)


def count_unit_listings(spark: SparkSession, intake_dir: str, wh: Warehouse, checkpoint: str) -> None:
    """Running per-run, per-unit counts of listed rows and distinct programs."""
    s = intake_stream(spark, intake_dir, "unit_fetches", FILES_PER_BATCH)
    wp_id = J.as_integer(J.object_fields("wp_list", "struct<id:string>")["id"])
    agg = (s.select(run_date(F.col("fetch_ts")).alias("run_date"), "fak_id",
                    F.col("position").isNotNull().alias("_listed"),
                    F.when(F.col("position").isNotNull() & J.is_valid_json("wp_list"), wp_id).alias("_wp"))
           .groupBy("run_date", "fak_id")
           .agg(F.count_if("_listed").alias("rows"), F.collect_set("_wp").alias("_programs")))

    def process(batch: DataFrame, batch_id: int) -> None:
        _append_updates(wh, "unit_listing_counts", batch, batch_id)

    run_until_caught_up(agg, process, checkpoint, output_mode="update")


def stream_unit_listing_counts(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Running counts of listed rows and distinct programs per run and unit."""
    root = scratch_path(spark, "stream-unit-counts")
    wh = Warehouse(spark, f"{root}/warehouse")
    count_unit_listings(spark, intake_dir, wh, f"{root}/checkpoint")
    schema = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("fak_id", T.LongType()),
                           T.StructField("rows", T.LongType()),
                           T.StructField("_programs", T.ArrayType(T.LongType())),
                           T.StructField("batch_id", T.LongType())])
    return _current_counts(wh, "unit_listing_counts", schema, ["run_date", "fak_id"]).select(
        "run_date", "fak_id", F.col("rows").cast("bigint").alias("rows"),
        F.size("_programs").cast("bigint").alias("programs"))


def count_statuses(spark: SparkSession, intake_dir: str, wh: Warehouse, checkpoint: str) -> None:
    """Running status of every program per run (its element in the run's
    latest valid record), merged by (run, program) batch by batch."""
    s = intake_stream(spark, intake_dir, "plan_fetches", FILES_PER_BATCH)
    recs = plan_records(s).where("valid")
    el = (recs.select("fetch_ts", "page", "position",
                      F.posexplode(J.elements(F.col("wp_key"), J.PLAN_PROGRAMS)).alias("pos", "e"))
          .select(run_date(F.col("fetch_ts")).alias("run_date"), J.as_integer("e.id").alias("wp_id"),
                  F.col("e.status").alias("status"), "fetch_ts", "page", "position", "pos")
          .where(F.col("wp_id").isNotNull()))
    agg = (el.groupBy("run_date", "wp_id")
           .agg(F.max_by("status", F.struct("fetch_ts", "page", "position", "pos")).alias("status")))

    def process(batch: DataFrame, batch_id: int) -> None:
        _append_updates(wh, "program_status_by_run", batch, batch_id)

    run_until_caught_up(agg, process, checkpoint, output_mode="update")


def stream_status_counts(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Running counts of programs per run and status."""
    root = scratch_path(spark, "stream-status-counts")
    wh = Warehouse(spark, f"{root}/warehouse")
    count_statuses(spark, intake_dir, wh, f"{root}/checkpoint")
    schema = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("wp_id", T.LongType()),
                           T.StructField("status", T.StringType()), T.StructField("batch_id", T.LongType())])
    return (_current_counts(wh, "program_status_by_run", schema, ["run_date", "wp_id"])
            .groupBy("run_date", "status")
            .agg(F.count(F.lit(1)).alias("programs")))
