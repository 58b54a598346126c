"""Continuous Bronze landing of export lines.

The export line table is read as a file stream.  A (source_file, line_number)
already seen is dropped by a streaming de-duplication held in the state store,
so a replayed delivery adds nothing.  Each micro-batch is classified and
written to the Bronze table of each resource type and to the quarantine table
in a partition of its own; a replayed micro-batch overwrites its own output.

Without ``replay_horizon`` every key seen is remembered (exact, with state
growing with the lines; use the RocksDB state store provider at scale).  With
it, keys are forgotten once the ``exported_at`` watermark has moved past them
by that delay, bounding the state.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans.bronze_store import append_part
from clinlake.plans.ingest import INCREMENTAL_INGEST_SQL, landed_lines
from clinlake.session import new_run_dir
from clinlake.sources.export_lines import LINE_KEY
from clinlake.streaming.common import file_stream, read_epochs, run_available, write_epoch

_SEEN_SCHEMA = "batch_id string, resource_type string, exported_at timestamp"

# After the whole stream, loaded and rejected lines per batch and type equal those of the batch appends.
LANDED_COUNTS_SQL = INCREMENTAL_INGEST_SQL


def land_micro_batch(spark: SparkSession, lines: DataFrame, state: str, target: str, epoch: int, ingest_ts: dt.datetime) -> None:
    part = F.lit(f"stream {state.rstrip('/').rpartition('/')[2]} {epoch}")
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_part(spark, lines, target, ingest_ts, part)
        seen = lines.groupBy("batch_id", "resource_type").agg(F.min("exported_at").alias("exported_at"))
        write_epoch(seen, f"{state}/seen", epoch)
    finally:
        lines.unpersist()


def start_bronze_stream(
    spark: SparkSession,
    lines_path: str,
    state: str,
    max_files_per_trigger: int | None = None,
    replay_horizon: str | None = None,
    target: str | None = None,
) -> None:
    """Append arriving lines to the Bronze store ``target``, which batch appends may write to as well (by default one under ``state``)."""
    target = target or f"{state}/bronze"
    lines = file_stream(spark, lines_path, max_files_per_trigger)
    if replay_horizon:
        fresh = lines.withWatermark("exported_at", replay_horizon).dropDuplicatesWithinWatermark(LINE_KEY)
    else:
        fresh = lines.dropDuplicates(LINE_KEY)
    run_available(
        lambda: fresh.writeStream.outputMode("append")
        .option("checkpointLocation", f"{state}/_checkpoints/bronze")
        .foreachBatch(lambda df, epoch: land_micro_batch(spark, df, state, target, epoch, dt.datetime.now(tz=dt.timezone.utc)))
        .trigger(availableNow=True)
        .start()
    )


def landed_counts(spark: SparkSession, state: str) -> DataFrame:
    """Loaded and rejected lines per (batch_id, resource_type) over everything landed."""
    counts = landed_lines(spark, f"{state}/bronze").groupBy("batch_id", "resource_type").agg(
        F.count_if("ok").alias("loaded"), F.count_if(~F.col("ok")).alias("rejected")
    )
    seen = read_epochs(spark, f"{state}/seen", _SEEN_SCHEMA).groupBy("batch_id", "resource_type").agg(
        F.min("exported_at").alias("exported_at")
    )
    return seen.join(counts, ["batch_id", "resource_type"], "left").select(
        "batch_id",
        "resource_type",
        "exported_at",
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )


def stream_bronze_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the Bronze stream over the export lines under ``root``; loaded and rejected per batch and type."""
    state = state or new_run_dir(spark, "stream_bronze")
    start_bronze_stream(spark, f"{root.rstrip('/')}/fhir_export_line.parquet", state)
    return landed_counts(spark, state)
