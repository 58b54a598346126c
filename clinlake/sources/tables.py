"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, merge_schema: bool = False) -> DataFrame:
    """Load the current contents of table ``name`` stored under ``root``.

    With ``merge_schema`` the schemas of all files are merged (a small job that
    reads every footer), so fields added by later batches read as NULL in older
    files; tables written in one piece do not need it.
    """
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    return reader.parquet(table_path(root, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    dynamic_partitions: bool = False,
) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    The count is observed on the write itself, so the plan runs once.  A
    partitioned write is rebalanced on the partition columns: Spark's adaptive
    execution keeps one file per partition value where it can and splits a
    partition value that is much larger than the others.  With
    ``dynamic_partitions`` only the partition values present in ``df`` are
    replaced.
    """
    observed = Observation(f"rows_{uuid.uuid4().hex}")
    data = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        data = data.hint("rebalance", *partition_by)
    writer = data.write.mode(mode)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    try:
        return int(observed.get.get("rows", 0))
    except Exception:
        # Adaptive execution may remove the metric when the plan turns out empty
        # at run time; count again in that (rare) case.
        return df.count()


def replace_table(df: DataFrame, path: str) -> int:
    """Replace a table's rows and schema."""
    return write_table(df, path, mode="overwrite")
