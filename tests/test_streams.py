"""Streaming jobs fed file by file, stopped and restarted, against their batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clinlake.operators import silver
from clinlake.plans.ingest import INCREMENTAL_INGEST_SQL
from clinlake.streaming import bronze_ingest, encounter_volume
from tests.frames import assert_same_rows, data_root, multiset


def split_by_batch(spark, root, table, folder, batch_column):
    """Write ``table`` as one Parquet file per batch, in batch order, into ``folder``."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    batches = [r[0] for r in df.select(batch_column).distinct().orderBy(batch_column).collect()]
    for i, b in enumerate(batches):
        df.filter(F.col(batch_column) == b).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return batches


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


def test_volume_stream_takes_far_end_dates(spark, tmp_path):
    source = spark.read.parquet(os.path.join(data_root("sf0.001"), "fhir_encounter.parquet"))
    far = F.col("period").withField("end", F.lit("9999-12-31"))
    source = source.filter("id IS NOT NULL").limit(20).withColumn("period", far)
    source.write.parquet(str(tmp_path / "stays"))
    stored = spark.read.parquet(str(tmp_path / "stays"))
    encounter_volume.start_encounter_volume_stream(spark, str(tmp_path / "stays"), str(tmp_path / "state"))
    counted = encounter_volume.current_counts(spark, str(tmp_path / "state")).agg(F.sum("encounter_count")).first()[0]
    assert counted == silver.silver_encounters(stored).count()


def test_bronze_stream_drops_replays(spark, tmp_path):
    root = data_root("sf0.001")
    folder = str(tmp_path / "lines")
    split_by_batch(spark, root, "fhir_export_line", folder, "batch_id")
    # Deliver the first batch a second time, as a new file.
    first = spark.read.parquet(f"{folder}/part-000")
    first.coalesce(1).write.parquet(f"{folder}/part-999")
    state = str(tmp_path / "state")
    bronze_ingest.start_bronze_stream(spark, f"{folder}/*", state, max_files_per_trigger=7)
    assert_same_rows(bronze_ingest.landed_counts(spark, state), INCREMENTAL_INGEST_SQL, root)


def test_volume_counts_follow_the_winning_version(spark):
    def versions(rows):
        df = spark.createDataFrame(rows, "encounter_id string, at int, year_month string, encounter_class string, facility_id string")
        return df.select("encounter_id", F.struct("at", "year_month", "encounter_class", "facility_id").alias("version"))

    earlier = versions([("moved", 1, "2024-01", "IMP", "f"), ("late", 5, "2024-01", "IMP", "f"), ("other", 1, "2024-01", "IMP", "f")])
    arrived = [("moved", 2, "2024-02", "IMP", None), ("moved", 2, "2024-02", "IMP", None), ("late", 4, "2024-03", "IMP", "f"), ("new", 1, "2024-04", "IMP", "f")]
    arrived = versions([*arrived, (None, 1, "2024-05", None, "f"), (None, 1, "2024-05", None, "f")])
    added = [("2024-02", "IMP", None, 1), ("2024-04", "IMP", "f", 1), ("2024-05", None, "f", 1), ("2024-05", None, "f", 1)]
    assert rows(encounter_volume.version_deltas(arrived, earlier)) == multiset([*added, ("2024-01", "IMP", "f", -1)])
    assert rows(encounter_volume.version_deltas(arrived, None)) == multiset([*added, ("2024-03", "IMP", "f", 1)])
