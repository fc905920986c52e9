"""Streaming sources and the micro-batch runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from currant.sources.intake import SCHEMAS


def intake_stream(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """An intake table read as a stream: every file ``<name>*.parquet`` that
    lands in ``folder`` is a new input, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    Progress lives in ``checkpoint``: a restart resumes after the last
    committed batch, and a batch interrupted before its commit is replayed,
    so ``process`` must be idempotent for a given batch id.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
