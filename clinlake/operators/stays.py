"""Measurements taken during a stay, linked by patient and time.

A stay is filed under the days that it covers, with a whole block of days as one
entry, and a measurement is looked up by its day and by its block.  So neither a
busy patient nor a stay of many years meets all of the other side.

Each entry lists its stays in one row: those that begin or end within it, and of
those that cover all of it only the one admitted last.  A measurement thus meets
one row for its day and one for its block, however many stays overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.measurements import VALID_RESULT_STATUSES
from clinlake.operators.timeline import day_bucket

BLOCK_DAYS = 32
# Statuses of stays that did not take place (yet).
NOT_HELD_STATUSES = ("planned", "cancelled", "entered-in-error")


def took_place() -> Column:
    """Whether a stay's status, NULL included, leaves it standing."""
    return ~F.coalesce(F.col("status").isin(*NOT_HELD_STATUSES), F.lit(False))


def _days_covered(first: Column, last: Column) -> Column:
    """Entries that cover the days from ``first`` to ``last``: whole blocks, and single days around them.

    ``inner`` marks an entry with neither the first nor the last day in it.
    """

    def entry(whole: bool, at: Column, low: Column, high: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), at.alias("at"), ((low > first) & (high < last)).alias("inner"))

    def entries(block: Column) -> Column:
        low, high = block * BLOCK_DAYS, (block + 1) * BLOCK_DAYS - 1
        days = F.transform(F.sequence(F.greatest(low, first), F.least(high, last)), lambda day: entry(False, day, day, day))
        return F.when((low >= first) & (high <= last), F.array(entry(True, block, low, high))).otherwise(days)

    return F.flatten(F.transform(F.sequence(_block(first), _block(last)), entries))


def _block(day: Column) -> Column:
    return F.floor(day / BLOCK_DAYS)


def _listed(stays: DataFrame) -> DataFrame:
    """One row per patient and entry with the stays that can hold a measurement taken then."""
    stay, inner = F.struct("admit_ts", "encounter_id", "end_ts"), F.col("entry.inner")
    return (
        stays.withColumn("entry", F.explode(_days_covered(day_bucket("admit_ts"), day_bucket("end_ts"))))
        .groupBy("patient_id", "entry.whole", "entry.at")
        .agg(F.array_append(F.collect_list(F.when(~inner, stay)), F.max(F.when(inner, stay))).alias("stays"))
    )


def _held_by(stays: str) -> Column:
    """Of the listed stays that hold ``taken_ts``, the one admitted last; NULL if there is none."""
    return F.array_max(F.filter(stays, lambda stay: F.col("taken_ts").between(stay["admit_ts"], stay["end_ts"])))


def measurements_by_stay(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Count, range, first and last value of each code and unit measured during each stay.

    Where stays overlap, a measurement belongs to the one admitted last.  A stay
    without a discharge is open if it is in progress; otherwise its end is
    unknown and it holds nothing.
    """
    v = F.col("value_numeric")
    measured = observations.filter(
        F.col("patient_id").isNotNull() & F.col("loinc_code").isNotNull() & F.col("effective_datetime").isNotNull()
        & v.isNotNull() & F.col("status").isin(*VALID_RESULT_STATUSES)
    ).select("patient_id", F.col("effective_datetime").alias("taken_ts"), "loinc_code", "value_unit", "value_numeric")
    final_ts = measured.agg(F.max("taken_ts").alias("final_ts"))
    open_stay = F.col("discharge_ts").isNull() & (F.col("status") == "in-progress")
    stays = (
        encounters.filter(F.col("encounter_id").isNotNull() & F.col("patient_id").isNotNull() & F.col("admit_ts").isNotNull() & took_place())
        .join(F.broadcast(final_ts))
        .withColumn("end_ts", F.least(F.when(open_stay, F.col("final_ts")).otherwise(F.col("discharge_ts")), "final_ts"))
        .filter((open_stay | F.col("discharge_ts").isNotNull()) & (F.col("admit_ts") <= F.col("end_ts")))
        .select("patient_id", "admit_ts", "end_ts", "encounter_id")
    )
    listed = _listed(stays)
    by_day = listed.filter(~F.col("whole")).select("patient_id", F.col("at").alias("day"), F.col("stays").alias("day_stays"))
    by_block = listed.filter("whole").select("patient_id", F.col("at").alias("block"), F.col("stays").alias("block_stays"))
    day = day_bucket("taken_ts")
    held = (
        measured.withColumns({"day": day, "block": _block(day)})
        .join(by_day, ["patient_id", "day"], "left")
        .withColumn("day_stay", _held_by("day_stays"))
        .drop("day_stays")
        .join(by_block, ["patient_id", "block"], "left")
        .withColumn("encounter_id", F.greatest("day_stay", _held_by("block_stays"))["encounter_id"])
        .filter(F.col("encounter_id").isNotNull())
    )
    moments = held.groupBy("encounter_id", "patient_id", "loinc_code", "value_unit", "taken_ts").agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")
    )
    return moments.groupBy("encounter_id", "patient_id", "loinc_code", "value_unit").agg(
        F.sum("n").alias("measurements"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        F.min_by("low", "taken_ts").alias("first_value"),
        F.max_by("high", "taken_ts").alias("last_value"),
    )
