"""Streaming jobs: final results, late rows and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from currant.plans import history, staging
from currant.sources.intake import read_intake
from currant.sources.store import Warehouse
from currant.streaming import jobs as sj
from tests.intake import frame, ts
from tests.rows import spark_rows


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The plan intake split into two landed files by landing time."""
    pf = read_intake(spark, sf001, "plan_fetches")
    cut = pf.select(F.percentile_approx("received_ts", 0.5)).first()[0]
    folder = tempfile.mkdtemp(prefix="currant-landing-")
    pf.where(F.col("received_ts") <= cut).coalesce(1).write.parquet(f"{folder}/plan_fetches-1.parquet")
    pf.where(F.col("received_ts") > cut).coalesce(1).write.parquet(f"{folder}/plan_fetches-2.parquet")
    return folder, pf


def _first_landed(pf):
    recs = staging.plan_records(pf).where("valid")
    return (recs.groupBy("id", "ap_key", "wp_key")
            .agg(F.min(F.struct("received_ts", "fetch_ts"))["fetch_ts"].alias("update_ts"))
            .select("id", "ap_key", "wp_key", "update_ts"))


def test_stream_plan_versions_resume_after_a_stop(spark, landing):
    folder, pf = landing
    root = tempfile.mkdtemp(prefix="currant-stream-")
    wh = Warehouse(spark, f"{root}/wh")
    # First the stream sees only file 1 (a stop after it), then both files.
    only_first = tempfile.mkdtemp(prefix="currant-landing-first-")
    os.symlink(f"{folder}/plan_fetches-1.parquet", f"{only_first}/plan_fetches-1.parquet")
    sj.stage_plan_versions(spark, only_first, wh, f"{root}/ck")
    sj.stage_plan_versions(spark, folder, wh, f"{root}/ck2")
    sj.stage_plan_versions(spark, folder, wh, f"{root}/ck2")
    assert spark_rows(sj.staged_versions(wh)) == spark_rows(_first_landed(pf))


def test_stream_late_fetches_match_row_by_row_definition(spark, sf001):
    pf = read_intake(spark, sf001, "plan_fetches")
    rows = sorted(pf.collect(), key=lambda r: r.received_ts)
    import datetime as dt
    late = []
    for r in rows:
        earlier = [o.fetch_ts for o in rows if o.received_ts < r.received_ts]
        if earlier and r.fetch_ts < max(earlier) - dt.timedelta(hours=1):
            late.append((r.id, r.fetch_ts, r.received_ts, r.page, r.position))
    got = spark_rows(sj.late_rows(pf))
    from tests.rows import normalised
    assert got == normalised(late)


def test_late_rows_on_made_up_landings(spark):
    # Made-up landings: a record fetched at 01:00 lands after records fetched at 05:00.
    rows = [{"fetch_ts": ts("2024-01-01 05:00:00"), "received_ts": ts("2024-01-01 05:00:01"), "page": 1, "position": 0, "id": 1},
            {"fetch_ts": ts("2024-01-01 01:00:00"), "received_ts": ts("2024-01-01 05:30:00"), "page": 1, "position": 1, "id": 2},
            {"fetch_ts": ts("2024-01-01 04:30:00"), "received_ts": ts("2024-01-01 05:31:00"), "page": 1, "position": 2, "id": 3}]
    got = [r.id for r in sj.late_rows(frame(spark, "plan_fetches", rows)).collect()]
    assert got == [2]


def test_stream_counts_match_batch_counts(spark, sf001):
    units = sj.stream_unit_listing_counts(spark, sf001)
    uf = read_intake(spark, sf001, "unit_fetches")
    from currant.functions import jsontext as J
    wp = J.as_integer(J.object_fields("wp_list", "struct<id:string>")["id"])
    batch = (uf.groupBy(F.to_date("fetch_ts").alias("run_date"), "fak_id")
             .agg(F.count_if(F.col("position").isNotNull()).alias("rows"),
                  F.count_distinct(F.when(F.col("position").isNotNull(), wp)).alias("programs")))
    assert spark_rows(units) == spark_rows(batch)
    statuses = sj.stream_status_counts(spark, sf001)
    by_run = history.program_status_by_run(read_intake(spark, sf001, "plan_fetches"))
    expected = by_run.groupBy(F.col("run").alias("run_date"), "status").agg(F.count(F.lit(1)).alias("programs"))
    assert spark_rows(statuses) == spark_rows(expected)


def test_streams_resume_from_their_checkpoint(spark, landing):
    folder, pf = landing
    live = tempfile.mkdtemp(prefix="currant-live-")
    root = tempfile.mkdtemp(prefix="currant-resume-")
    wh = Warehouse(spark, f"{root}/wh")
    os.symlink(f"{folder}/plan_fetches-1.parquet", f"{live}/plan_fetches-1.parquet")
    sj.stage_plan_versions(spark, live, wh, f"{root}/ck-versions")
    sj.divert_late_fetches(spark, live, wh, f"{root}/ck-late")
    # The second file lands; both streams resume where they stopped.
    os.symlink(f"{folder}/plan_fetches-2.parquet", f"{live}/plan_fetches-2.parquet")
    sj.stage_plan_versions(spark, live, wh, f"{root}/ck-versions")
    sj.divert_late_fetches(spark, live, wh, f"{root}/ck-late")
    assert spark_rows(sj.staged_versions(wh)) == spark_rows(_first_landed(pf))
    late_schema = sj.late_rows(pf).schema
    assert spark_rows(sj._read_batches(wh, "late_fetches", late_schema)) == spark_rows(sj.late_rows(pf))
    assert len(wh.tables("late_fetches_batches")) == 2


def test_watermark_carries_across_batches(spark):
    live = tempfile.mkdtemp(prefix="currant-live-")
    root = tempfile.mkdtemp(prefix="currant-carry-")
    wh = Warehouse(spark, f"{root}/wh")
    # Made-up landings: the second file brings a record fetched long before the first file's.
    first = [{"fetch_ts": ts("2024-01-01 05:00:00"), "received_ts": ts("2024-01-01 05:00:01"),
              "page": 1, "position": 0, "id": 1}]
    second = [{"fetch_ts": ts("2024-01-01 03:00:00"), "received_ts": ts("2024-01-01 06:00:00"),
               "page": 1, "position": 1, "id": 2},
              {"fetch_ts": ts("2024-01-01 04:30:00"), "received_ts": ts("2024-01-01 06:00:01"),
               "page": 1, "position": 2, "id": 3}]
    frame(spark, "plan_fetches", first).coalesce(1).write.parquet(f"{live}/plan_fetches-1.parquet")
    sj.divert_late_fetches(spark, live, wh, f"{root}/ck")
    frame(spark, "plan_fetches", second).coalesce(1).write.parquet(f"{live}/plan_fetches-2.parquet")
    sj.divert_late_fetches(spark, live, wh, f"{root}/ck")
    schema = sj.late_rows(frame(spark, "plan_fetches", first)).schema
    assert [r.id for r in sj._read_batches(wh, "late_fetches", schema).collect()] == [2]


def test_records_received_together_count_alike_in_one_file_and_in_two(spark):
    # Made-up landings: two records with one received time, fetched hours apart, with one payload.
    live = tempfile.mkdtemp(prefix="currant-live-")
    root = tempfile.mkdtemp(prefix="currant-ties-")
    wh = Warehouse(spark, f"{root}/wh")
    rows = [{"fetch_ts": ts(f"2024-01-01 {hour}:00:00"), "received_ts": ts("2024-01-01 09:00:00"),
             "page": 1, "position": i, "id": 1, staging.WP: "[]"} for i, hour in enumerate(["08", "03"])]
    for n, row in enumerate(rows):
        frame(spark, "plan_fetches", [row]).coalesce(1).write.parquet(f"{live}/plan_fetches-{n}.parquet")
        sj.divert_late_fetches(spark, live, wh, f"{root}/late")
        sj.stage_plan_versions(spark, live, wh, f"{root}/versions")
    together = frame(spark, "plan_fetches", rows)
    assert sj.late_rows(together).count() == 0
    assert sj._read_batches(wh, "late_fetches", sj.late_rows(together).schema).count() == 0
    assert spark_rows(sj.staged_versions(wh)) == spark_rows(_first_landed(together))
    assert wh.read("plan_versions").count() == 1
