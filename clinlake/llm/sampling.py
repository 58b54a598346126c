"""Bounded samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.joins import broadcast_if_small
from clinlake.session import reliable_checkpoint

SPOTS = 1 << 40


def hashed_sample(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """All rows if there are at most ``size``, else those whose keys hash below a threshold: about ``size`` of them.

    The threshold follows from a count, so rows are chosen where they are read
    and none are sorted or gathered.  The same rows always give the same sample.
    """
    count = rows.count()
    if count <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(*keys), F.lit(SPOTS)) < F.lit(SPOTS * size // count))


def hashed_sample_by(rows: DataFrame, group: str, keys: list[str], size: int) -> DataFrame:
    """As ``hashed_sample``, with about ``size`` rows of each group; a group with no more is whole.  Rows need a group."""
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.lit(float(size)) / F.col("_rows")
    spot = F.pmod(F.xxhash64(*keys), F.lit(SPOTS)) / F.lit(float(SPOTS))
    return rows.join(broadcast_if_small(reliable_checkpoint(counts)), group).filter(spot < share).select(*rows.columns)
