"""Drift of numeric values between two periods, in bins that follow the earlier one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.joins import broadcast_if_small

SHARE_FLOOR = 1e-6
BINS = 10
#: Ranks of the edges are off by at most one in this many rows.
RANK_ACCURACY = 1000


def value_drift(
    rows: DataFrame, groups: Sequence[str], value: str, baseline: Column, current: Column, edges: DataFrame | None = None
) -> DataFrame:
    """Rows of two periods in each bin of ``value``, per group, and the bin's term of the population stability index.

    ``baseline`` and ``current`` say which rows belong to which period.  Bins are
    cut at the tenths of a group's baseline values, found by a sketch that Spark
    merges over tasks, or at the array ``edges`` of the table of that name, where
    it has the group.  A bin holds values above ``lower_edge`` up to
    ``upper_edge``; NULL is no limit.  Empty bins are listed.  Groups without rows in
    one of the periods are left out, as are rows without a value (NaN counts as
    none).  A NULL in ``groups`` is a group of its own.
    """
    own = {name: F.col(name) for name in groups}
    used = rows.filter(F.col(value).isNotNull() & ~F.isnan(value) & (baseline | current)).select(
        *own.values(), F.col(value).alias("_value"), baseline.alias("_baseline"), current.alias("_current")
    )
    tenths = [k / BINS for k in range(1, BINS)]
    summary = (
        used.groupBy(*groups)
        .agg(
            F.percentile_approx(F.when(F.col("_baseline"), F.col("_value")), tenths, RANK_ACCURACY).alias("_edges"),
            F.count_if("_baseline").alias("_baseline_total"),
            F.count_if("_current").alias("_current_total"),
        )
        .filter("_baseline_total > 0 AND _current_total > 0")
    )

    def joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """A join on the groups, NULL equal to NULL, without the right side's group columns."""
        renamed = right.withColumnsRenamed({name: f"_right_{name}" for name in groups})
        same = [F.col(name).eqNullSafe(F.col(f"_right_{name}")) for name in groups]
        return left.join(broadcast_if_small(renamed), same, how).drop(*[f"_right_{name}" for name in groups])

    if edges is not None:
        given = edges.select(*groups, F.col("edges").alias("_given"))
        summary = joined(summary, given, "left").withColumn("_edges", F.coalesce("_given", "_edges")).drop("_given")
    summary = summary.withColumn("_edges", F.array_sort(F.array_distinct("_edges")))
    bins = F.size(F.filter("_edges", lambda edge: edge < F.col("_value")))
    counts = (
        joined(used, summary, "inner")
        .groupBy(*groups, bins.alias("_bin"))
        .agg(F.count_if("_baseline").alias("_in_baseline"), F.count_if("_current").alias("_in_current"))
    )
    found = counts.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("_bin", F.struct("_in_baseline", "_in_current")))).alias("_found"))
    every = joined(summary, found, "inner").withColumn("_bin", F.explode(F.sequence(F.lit(0), F.size("_edges"))))
    baseline_rows, current_rows = (F.coalesce(F.col("_found")[F.col("_bin")][name], F.lit(0)) for name in ("_in_baseline", "_in_current"))
    q = F.greatest(baseline_rows / F.col("_baseline_total"), F.lit(SHARE_FLOOR))
    p = F.greatest(current_rows / F.col("_current_total"), F.lit(SHARE_FLOOR))
    return every.select(
        *groups,
        F.when(F.col("_bin") > 0, F.get("_edges", F.col("_bin") - 1)).alias("lower_edge"),
        F.get("_edges", F.col("_bin")).alias("upper_edge"),
        baseline_rows.alias("baseline_rows"),
        current_rows.alias("current_rows"),
        ((p - q) * F.ln(p / q)).alias("contribution"),
    )
