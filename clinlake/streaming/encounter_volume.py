"""Monthly encounter counts kept current as encounter versions stream in.

The versions that a micro-batch brings are stored, and compared with the earlier
ones of the same encounter ids (latest ingest, then the Silver tie rule).  When a
newer version wins, its group (month, class, facility) gets a count and the group
of the one before loses it, so a stay that moves between groups is counted once.
Each micro-batch adds these deltas to the stored counts (a table bounded by the
number of groups).  Two versions of the counts are stored in turn, so the table
doesn't grow with the micro-batches, and one that is replayed starts again from
the version before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.clinical import year_month
from clinlake.operators import silver
from clinlake.plans.marts import ENCOUNTER_SUMMARY_SQL
from clinlake.session import new_run_dir, reliable_checkpoint
from clinlake.streaming.common import EPOCH_COLUMN, file_stream, read_epochs, run_available, write_epoch

GROUP = ["year_month", "encounter_class", "facility_id"]

# After the whole stream, the counts equal the monthly mart's encounter counts.
CURRENT_COUNTS_SQL = f"SELECT year_month, encounter_class, facility_id, encounter_count FROM ({ENCOUNTER_SUMMARY_SQL})"
_ORDER = ["_ingest_timestamp", *silver.ENCOUNTER_COLUMNS]
_COUNT_SCHEMA = "year_month string, encounter_class string, facility_id string, encounter_count long, version long"
COUNTS = "group_counts"


def _group_of(version: str, change: int) -> Column:
    return F.struct(*[F.col(f"{version}.{name}").alias(name) for name in GROUP], F.lit(change).cast("long").alias("delta"))


def version_deltas(arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Count deltas of a micro-batch: -1 for the group of a replaced version, +1 for the winner's; a stay without an id adds 1.

    ``arrived`` and ``earlier`` have an ``encounter_id`` and a ``version``, a struct
    that compares as versions do.  Only ``earlier`` versions of ids that arrived again are gathered.
    """
    has_id = F.col("encounter_id").isNotNull()
    new = arrived.filter(has_id).select("encounter_id", F.col("version").alias("new"), F.lit(None).cast(arrived.schema["version"].dataType).alias("old"))
    if earlier is not None:
        again = earlier.join(new.select("encounter_id"), "encounter_id", "left_semi")
        new = new.unionByName(again.select("encounter_id", F.lit(None).cast(arrived.schema["version"].dataType).alias("new"), F.col("version").alias("old")))
    winners = new.groupBy("encounter_id").agg(F.max("new").alias("new"), F.max("old").alias("old")).filter("old IS NULL OR new > old")
    changes = F.when(F.col("old").isNull(), F.array(_group_of("new", 1))).otherwise(F.array(_group_of("new", 1), _group_of("old", -1)))
    return winners.select(F.inline(changes)).unionByName(arrived.filter(~has_id).select(F.inline(F.array(_group_of("version", 1)))))


def start_encounter_volume_stream(
    spark: SparkSession, bronze_path: str, state: str, max_files_per_trigger: int | None = None
) -> None:
    rows = silver.encounter_rows(file_stream(spark, bronze_path, max_files_per_trigger)).select(
        "encounter_id", F.struct(*_ORDER, year_month("admit_ts").alias("year_month")).alias("version")
    )
    versions_path, counts_path = f"{state}/versions", f"{state}/{COUNTS}"

    def add_versions(arrived: DataFrame, epoch: int) -> None:
        # A micro-batch that is replayed writes its versions again, and is compared with those of the ones before it.
        write_epoch(arrived, versions_path, epoch)
        versions = spark.read.schema(arrived.schema.add(EPOCH_COLUMN, "long")).parquet(versions_path)
        earlier = versions.filter(F.col(EPOCH_COLUMN) < epoch) if epoch else None
        deltas = version_deltas(versions.filter(F.col(EPOCH_COLUMN) == epoch), earlier)
        stored = read_epochs(spark, counts_path, _COUNT_SCHEMA)
        last = stored.filter(F.col("version") < epoch).agg(F.max(F.struct("version", F.col(EPOCH_COLUMN).alias("place"))).alias("last")).first()["last"]
        base = stored.filter(F.col("version") == F.lit(last and last.version)).select(*GROUP, F.col("encounter_count").alias("delta"))
        merged = (
            base.unionByName(deltas)
            .groupBy(*GROUP)
            .agg(F.sum("delta").cast("long").alias("encounter_count"))
            .filter(F.col("encounter_count") != 0)
            .withColumn("version", F.lit(epoch).cast("long"))
        )
        # Materialise first: the new version is written into the table it was computed from.
        write_epoch(reliable_checkpoint(merged), counts_path, 1 - last.place if last else 0)

    run_available(
        lambda: rows.writeStream.outputMode("append")
        .option("checkpointLocation", f"{state}/_checkpoints/versions")
        .foreachBatch(add_versions)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    stored = read_epochs(spark, f"{state}/{COUNTS}", _COUNT_SCHEMA)
    last = stored.agg(F.max("version").alias("_last"))
    return stored.join(last, stored["version"] == last["_last"], "left_semi").select(*GROUP, "encounter_count")


def stream_encounter_volume(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the encounter volume stream over the Bronze encounters under ``root``; the current counts."""
    state = state or new_run_dir(spark, "stream_encounter_volume")
    start_encounter_volume_stream(spark, f"{root.rstrip('/')}/fhir_encounter.parquet", state)
    return current_counts(spark, state)
