"""Run history: per-run summaries and row-count drift between successful runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def run_summary(history: DataFrame) -> DataFrame:
    """One row per run: span, status and rows written per layer."""
    def layer_rows(layer: str):
        return F.sum(F.when(F.col("layer") == F.lit(layer), F.col("row_count"))).alias(f"{layer}_rows")

    return history.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.when(F.count_if(F.col("ended_at").isNull()) > 0, F.lit(None).cast("timestamp"))
        .otherwise(F.max("ended_at"))
        .alias("ended_at"),
        F.when(F.count_if(F.col("status") == F.lit("stopped")) > 0, F.lit("stopped")).otherwise(F.lit("succeeded")).alias("status"),
        *[layer_rows(layer) for layer in LAYERS],
        F.count(F.col("row_count")).alias("tables_written"),
    )


def row_count_drift(history: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Successful table loads whose row count moved more than ``tolerance`` against the previous one.

    The window is per table over its successful runs, one row per run.
    """
    ok = history.filter((F.col("status") == F.lit("succeeded")) & F.col("row_count").isNotNull())
    per_table = Window.partitionBy("layer", "table_name").orderBy("started_at", "run_id")
    ratio = F.try_divide((F.col("row_count") - F.col("previous_row_count")).cast("double"), F.col("previous_row_count"))
    return (
        ok.withColumn("previous_row_count", F.lag("row_count").over(per_table))
        .filter(F.col("previous_row_count").isNotNull())
        .withColumn("change_ratio", F.when(F.col("previous_row_count") != 0, ratio))
        .select(
            "run_id",
            "layer",
            "table_name",
            "row_count",
            "previous_row_count",
            "change_ratio",
            F.coalesce(F.abs(F.col("change_ratio")) > F.lit(tolerance), F.lit(False)).alias("drifted"),
        )
    )
