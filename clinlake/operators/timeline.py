"""Ordered per-key timelines that stay parallel when one key is huge.

A plain ``Window.partitionBy(patient)`` sends every row of a patient to one
task.  When a single patient (or a placeholder id) holds a large share of the
rows, that task becomes the whole job.  ``along_timeline`` splits each key's
timeline into day buckets:

1. inside a (key, day) bucket, an ordinary window gives the position, the
   previous row and running sums;
2. a grouped aggregate (combined map-side) summarises each bucket: its row
   count, its flag sums and its last row;
3. a window over the bucket summaries, one row per key and day, turns them into
   offsets and the last row of the previous non-empty bucket;
4. a join on (key, day) stitches the two together.

Every step is bounded by the rows of one key in one day or by the number of
days a key spans, never by the rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.clinical import MICROS_PER_DAY


@dataclass(frozen=True)
class OrderKey:
    """One ascending sort column of the timeline; ``nulls_last`` places NULLs after values."""

    column: str
    nulls_last: bool = False

    def window_order(self) -> Column:
        c = F.col(self.column)
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()

    def struct_fields(self, i: int) -> list[Column]:
        c = F.col(self.column)
        if self.nulls_last:
            return [c.isNull().alias(f"_n{i}"), c.alias(f"_v{i}")]
        return [c.alias(f"_v{i}")]


def day_bucket(ts: Column | str) -> Column:
    """Whole UTC days since the epoch: the bucket that splits a timeline."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def along_timeline(
    df: DataFrame,
    key: str,
    order: Sequence[OrderKey],
    bucket: Column,
    previous: Sequence[str] = (),
    running_sums: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Add timeline columns to the rows of ``df`` (whose ``key`` must be non-NULL).

    * ``previous``: for each named column ``c``, ``prev_<c>`` holds its value in
      the immediately preceding row of the key's timeline (NULL for the first).
    * ``running_sums``: for each named numeric column ``c``, ``cum_<c>`` is its
      sum from the first row up to and including this row (NULL counts as 0).
    * ``position``: name of a 1-based position column, if wanted.

    ``bucket`` must not decrease along ``order`` (a day of the first order column).
    """
    order = list(order)
    rows = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*[o.window_order() for o in order])
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = rows.withColumn("_pos", F.row_number().over(in_bucket))
    for c in previous:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket))
    for c in running_sums:
        local = local.withColumn(f"_run_{c}", F.coalesce(F.sum(c).over(running), F.lit(0)))

    # The summary is grouped on the window's own partitioning, so it adds no shuffle.
    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    summary_aggs += [F.coalesce(F.sum(c), F.lit(0)).alias(f"_sum_{c}") for c in running_sums]
    if previous:
        summary_aggs.append(F.max_by(F.struct(*[F.col(c) for c in previous]), F.col("_pos")).alias("_last"))
    summary = local.groupBy(key, "_bucket").agg(*summary_aggs)

    by_key = Window.partitionBy(key).orderBy("_bucket")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in running_sums],
        *([F.lag("_last").over(by_key).alias("_prev_last")] if previous else []),
    )

    joined = local.join(offsets, [key, "_bucket"], "inner")
    out = joined
    if position:
        out = out.withColumn(position, F.col("_offset") + F.col("_pos"))
    for c in previous:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_pos") == 1, F.col("_prev_last").getField(c)).otherwise(F.col(f"_lag_{c}")),
        )
    for c in running_sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_run_{c}"))
    helpers = ["_bucket", "_pos", "_offset", "_prev_last"]
    helpers += [f"_lag_{c}" for c in previous]
    helpers += [f"_run_{c}" for c in running_sums] + [f"_off_{c}" for c in running_sums]
    return out.drop(*[h for h in helpers if h in out.columns])
