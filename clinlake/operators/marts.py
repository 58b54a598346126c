"""Gold: encounter timelines, readmissions and population-health marts.

All marts are grouped aggregates (partial aggregation before the shuffle).  The
one ordered computation, the patient timeline behind readmissions, goes
through ``along_timeline`` so that a patient with a huge history still spreads
over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.clinical import (
    MICROS_PER_DAY,
    age_band,
    gap_days,
    los_hours,
    utc_date,
    utc_year,
    year_month,
)
from clinlake.operators.stays import took_place
from clinlake.operators.timeline import OrderKey, along_timeline, day_bucket

# Encounter classes in which a patient occupies a bed: inpatient, acute, non-acute, observation and short stay.
BED_CLASSES = ("IMP", "ACUTE", "NONAC", "OBSENC", "SS")

READMISSION_COLUMNS = [
    "encounter_id",
    "patient_id",
    "encounter_class",
    "facility_id",
    "admit_ts",
    "discharge_ts",
    "los_hours",
    "previous_discharge_ts",
    "gap_days",
    "is_readmission",
]

# Order of a patient's stays: admission time, then encounter id (NULL last);
# the remaining columns only settle exact ties so that runs are repeatable.
TIMELINE_ORDER = [
    OrderKey("admit_ts"),
    OrderKey("encounter_id", nulls_last=True),
    OrderKey("discharge_ts", nulls_last=True),
    OrderKey("encounter_class", nulls_last=True),
    OrderKey("facility_id", nulls_last=True),
    OrderKey("status", nulls_last=True),
    OrderKey("type_code", nulls_last=True),
]


def _timeline_order(df: DataFrame) -> list[OrderKey]:
    return [o for o in TIMELINE_ORDER if o.column in df.columns]


def _on_timeline(df: DataFrame) -> Column:
    return F.col("patient_id").isNotNull() & F.col("admit_ts").isNotNull()


def flag_readmissions(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Place each encounter on its patient's timeline and flag 30-day readmissions.

    ``previous_discharge_ts`` is the discharge of the immediately preceding stay;
    ``gap_days`` counts UTC calendar days from it to this admission; a stay is a
    readmission when ``0 <= gap_days <= days``.  Encounters without a patient or
    an admission time are kept, unflagged.

    Only rows with a timeline go through the timeline pass; the others join
    them afterwards.
    """
    on = _on_timeline(encounters)
    placed = along_timeline(
        encounters.filter(on),
        key="patient_id",
        order=_timeline_order(encounters),
        bucket=day_bucket("admit_ts"),
        previous=["discharge_ts"],
    )
    placed = placed.unionByName(encounters.filter(~on), allowMissingColumns=True)
    placed = placed.withColumnRenamed("prev_discharge_ts", "previous_discharge_ts")
    placed = placed.withColumn("gap_days", gap_days("admit_ts", "previous_discharge_ts")).withColumn(
        "is_readmission", F.coalesce(F.col("gap_days").between(0, days), F.lit(False))
    )
    return placed.withColumn("los_hours", los_hours("admit_ts", "discharge_ts")).select(
        *READMISSION_COLUMNS, *[c for c in encounters.columns if c not in READMISSION_COLUMNS]
    )


def _rate(count_col: str, total_col: str) -> Column:
    return F.try_divide(F.col(count_col).cast("double"), F.col(total_col))


def encounter_summary(flagged: DataFrame, by: Sequence[str] = ("encounter_class", "facility_id")) -> DataFrame:
    """Monthly mart: volume, mean stay in days and readmissions per month and ``by``.

    A readmission counts in the month of its own admission.
    """
    return (
        flagged.groupBy(year_month("admit_ts").alias("year_month"), *by)
        .agg(
            F.count(F.lit(1)).alias("encounter_count"),
            F.avg(F.col("los_hours") / 24.0).alias("avg_los_days"),
            F.count_if(F.col("is_readmission")).alias("readmission_count"),
        )
        .withColumn("readmission_rate", _rate("readmission_count", "encounter_count"))
    )


def encounter_volume(encounters: DataFrame, by: Sequence[str] = ("facility_id", "type_code")) -> DataFrame:
    """Encounter counts by month and the ``by`` columns."""
    return encounters.groupBy(year_month("admit_ts").alias("year_month"), *by).agg(
        F.count(F.lit(1)).alias("encounter_count")
    )


def avg_length_of_stay(encounters: DataFrame, by: Sequence[str] = ("encounter_class",)) -> DataFrame:
    """Mean stay in days; open and negative stays are counted but left out of the mean."""
    hours = los_hours("admit_ts", "discharge_ts")
    return encounters.groupBy(*by).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count(hours).alias("stays_counted"),
        F.avg(hours / 24.0).alias("avg_los_days"),
    )


def readmission_rate(flagged: DataFrame, by: Sequence[str] = ("encounter_class",)) -> DataFrame:
    """Share of encounters flagged as readmissions, per month and ``by``."""
    return (
        flagged.groupBy(year_month("admit_ts").alias("year_month"), *by)
        .agg(
            F.count(F.lit(1)).alias("encounter_count"),
            F.count_if(F.col("is_readmission")).alias("readmission_count"),
        )
        .withColumn("readmission_rate", _rate("readmission_count", "encounter_count"))
    )


def inpatient_readmission_rate(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Readmission rate where only inpatient ('IMP') stays form the timeline."""
    inpatient = encounters.filter(F.col("encounter_class") == F.lit("IMP"))
    return readmission_rate(flag_readmissions(inpatient, days), by=("facility_id",))


def readmission_chains(flagged: DataFrame) -> DataFrame:
    """Episodes of back-to-back readmissions: a non-readmission stay and the
    readmissions that directly follow it.  One row per episode of two or more stays."""
    on = flagged.filter(_on_timeline(flagged)).withColumn(
        "_starts", F.when(F.col("is_readmission"), F.lit(0)).otherwise(F.lit(1))
    )
    order = _timeline_order(on)
    numbered = along_timeline(
        on, key="patient_id", order=order, bucket=day_bucket("admit_ts"), running_sums=["_starts"]
    )
    sort_struct = F.struct(*[f for i, o in enumerate(order) for f in o.struct_fields(i)])
    return (
        numbered.groupBy("patient_id", F.col("cum__starts").alias("_episode"))
        .agg(
            F.min_by(F.struct("encounter_id", "admit_ts"), sort_struct).alias("_first"),
            F.max_by(F.col("discharge_ts"), sort_struct).alias("last_discharge_ts"),
            F.count(F.lit(1)).alias("encounters"),
        )
        .filter(F.col("encounters") >= 2)
        .select(
            "patient_id",
            F.col("_first.encounter_id").alias("first_encounter_id"),
            F.col("_first.admit_ts").alias("first_admit_ts"),
            "last_discharge_ts",
            "encounters",
        )
    )


def patient_utilization(flagged: DataFrame) -> DataFrame:
    """Per-patient visits, inpatient stays and days, emergency visits and readmissions."""
    inpatient = F.col("encounter_class") == F.lit("IMP")
    return (
        flagged.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_if(inpatient).alias("inpatient_stays"),
            F.coalesce(F.sum(F.when(inpatient, F.col("los_hours") / 24.0)), F.lit(0.0)).alias("inpatient_days"),
            F.count_if(F.col("encounter_class") == F.lit("EMER")).alias("emergency_visits"),
            F.count_if(F.col("is_readmission")).alias("readmissions"),
            F.max("admit_ts").alias("last_admit_ts"),
        )
    )


def patient_demographics(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Patient counts by age band at ``as_of``, gender and state."""
    band = age_band(F.col("birth_date"), F.lit(as_of))
    return patients.groupBy(band.alias("age_band"), "gender", "state").agg(
        F.count(F.lit(1)).alias("patient_count")
    )


def population_breakdown(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Three distributions from one scan: age band; state and postal code; gender."""
    banded = patients.select(
        age_band(F.col("birth_date"), F.lit(as_of)).alias("age_band"), "state", "postal_code", "gender"
    )
    grouped = banded.groupingSets(
        [["age_band"], ["state", "postal_code"], ["gender"]], "age_band", "state", "postal_code", "gender"
    ).agg(F.count(F.lit(1)).alias("patient_count"), F.grouping_id().alias("_gid"))
    # grouping_id bits, most significant first: age_band, state, postal_code, gender.
    label = (
        F.when(F.col("_gid") == 0b0111, F.lit("age_band"))
        .when(F.col("_gid") == 0b1001, F.lit("geography"))
        .when(F.col("_gid") == 0b1110, F.lit("gender"))
    )
    return grouped.select(
        label.alias("breakdown"), "age_band", "state", "postal_code", "gender", "patient_count"
    )


def encounters_with_patients(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Every encounter with its patient's gender, birth date, state and age band at admission.

    A left join on the patient key: encounters of unknown patients keep NULLs.
    Patient ids are unique in ``patients``, so no encounter is multiplied.
    """
    known = patients.filter(F.col("patient_id").isNotNull()).select("patient_id", "gender", "birth_date", "state")
    joined = encounters.select("encounter_id", "patient_id", "encounter_class", "facility_id", "admit_ts").join(
        known, "patient_id", "left"
    )
    return joined.select(
        "encounter_id",
        "patient_id",
        "encounter_class",
        "facility_id",
        "admit_ts",
        "gender",
        "birth_date",
        "state",
        age_band(F.col("birth_date"), utc_date("admit_ts")).alias("age_band"),
    )


def encounter_volume_by_demographics(with_patients: DataFrame) -> DataFrame:
    """Encounters and distinct patients by admission year, age band and gender."""
    return with_patients.groupBy(utc_year("admit_ts").alias("year"), "age_band", "gender").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    )


def open_encounters(encounters: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Census of stays still open at ``as_of``, per facility."""
    as_of_col = F.lit(as_of).cast("timestamp")
    still_open = encounters.filter(
        (F.col("status") == F.lit("in-progress"))
        & F.col("discharge_ts").isNull()
        & (F.col("admit_ts") <= as_of_col)
    )
    span = F.unix_micros(as_of_col) - F.unix_micros(F.col("oldest_admit_ts"))
    return (
        still_open.groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("open_encounters"), F.min("admit_ts").alias("oldest_admit_ts"))
        .withColumn("max_open_days", F.floor(span / F.lit(MICROS_PER_DAY)).cast("long"))
    )


def facility_dimension(encounters: DataFrame) -> DataFrame:
    """One row per facility: its usual name, the spellings seen and its activity span."""
    with_facility = encounters.filter(F.col("facility_id").isNotNull())
    names = (
        with_facility.filter(F.col("facility_name").isNotNull())
        .groupBy("facility_id", F.trim("facility_name").alias("_name"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("facility_id")
        .agg(F.min_by("_name", F.struct((-F.col("_n")).alias("n"), F.col("_name").alias("name"))).alias("facility_name"))
    )
    activity = with_facility.groupBy("facility_id").agg(
        F.count_distinct("facility_name").alias("name_variants"),
        F.count(F.lit(1)).alias("encounter_count"),
        F.min("admit_ts").alias("first_admit_ts"),
        F.max("admit_ts").alias("last_admit_ts"),
    )
    return activity.join(names, "facility_id", "left").select(
        "facility_id", "facility_name", "name_variants", "encounter_count", "first_admit_ts", "last_admit_ts"
    )


def approx_distinct_patients(encounters: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per month and facility."""
    return encounters.groupBy(year_month("admit_ts").alias("year_month"), "facility_id").agg(
        F.approx_count_distinct("patient_id", rsd=relative_sd).cast("double").alias("approx_patients")
    )


def approx_length_of_stay_quantiles(flagged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the stay in hours, per class."""
    q = F.percentile_approx("los_hours", [0.5, 0.9], accuracy)
    return (
        flagged.filter(F.col("los_hours").isNotNull())
        .groupBy("encounter_class")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("encounter_class", "n", F.col("_q")[0].alias("median_los_hours"), F.col("_q")[1].alias("p90_los_hours"))
    )


def patient_event_timeline(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """One numbered timeline per patient merging admissions and measurements."""
    enc = encounters.filter(_on_timeline(encounters)).select(
        "patient_id",
        F.col("admit_ts").alias("event_ts"),
        F.lit("encounter").alias("event_type"),
        F.col("encounter_id").alias("record_id"),
        F.col("encounter_class").alias("code"),
    )
    obs = observations.filter(
        F.col("patient_id").isNotNull() & F.col("effective_datetime").isNotNull()
    ).select(
        "patient_id",
        F.col("effective_datetime").alias("event_ts"),
        F.lit("observation").alias("event_type"),
        F.col("observation_id").alias("record_id"),
        F.col("loinc_code").alias("code"),
    )
    order = [
        OrderKey("event_ts"),
        OrderKey("event_type"),
        OrderKey("record_id", nulls_last=True),
        OrderKey("code", nulls_last=True),
    ]
    numbered = along_timeline(
        enc.unionByName(obs), key="patient_id", order=order, bucket=day_bucket("event_ts"), position="seq"
    )
    return numbered.select("patient_id", F.col("seq").cast("long").alias("seq"), "event_ts", "event_type", "record_id", "code")


def encounter_overlaps(flagged: DataFrame) -> DataFrame:
    """Stays that begin before the patient's previous stay was discharged.

    Overlapping stays usually mean a transfer recorded as two encounters or a
    wrong period; they are never counted as readmissions.  ``overlap_hours`` is
    the time from this admission to the previous discharge.
    """
    overlap = F.unix_micros("previous_discharge_ts") - F.unix_micros("admit_ts")
    return flagged.filter(F.col("previous_discharge_ts") > F.col("admit_ts")).select(
        "encounter_id",
        "patient_id",
        "encounter_class",
        "facility_id",
        "admit_ts",
        "previous_discharge_ts",
        (overlap / F.lit(3_600_000_000.0)).alias("overlap_hours"),
    )


def daily_census(encounters: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Patients in house at each UTC midnight up to ``as_of``, per facility.

    A stay is in house at midnight ``M`` when it was admitted before ``M`` and
    is still open at ``M`` (discharged after it, or in progress).  Only stays in
    a bed that took place count, and a patient with overlapping stays at a
    facility counts once.  Each span contributes +1 on its first midnight and -1
    after its last one; the deltas are summed per facility and day (combined
    map-side) and a running sum over the days of each facility gives the census.
    The work grows with the stays and with facilities times days, not with
    patient-days.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    valid = encounters.filter(
        F.col("encounter_class").isin(*BED_CLASSES)
        & took_place()
        & (F.col("admit_ts") < as_of_col)
        & (
            (F.col("discharge_ts") >= F.col("admit_ts"))
            | (F.col("discharge_ts").isNull() & (F.col("status") == F.lit("in-progress")))
        )
    )
    end = F.least(F.coalesce(F.col("discharge_ts"), as_of_col), as_of_col)
    # Last midnight strictly before the discharge, or at or before as_of for open stays.
    last_before_end = F.when(
        F.col("discharge_ts").isNotNull() & (F.col("discharge_ts") <= as_of_col),
        utc_date(F.timestamp_micros(F.unix_micros(end) - F.lit(1))),
    ).otherwise(utc_date(as_of_col))
    stays = valid.select(
        "facility_id",
        "patient_id",
        F.date_add(utc_date("admit_ts"), 1).alias("_first"),
        last_before_end.alias("_last"),
    ).filter(F.col("_first") <= F.col("_last"))
    # A patient has at most one row per first midnight here, so the window is bounded by days.
    longest = stays.filter("patient_id IS NOT NULL").groupBy("facility_id", "patient_id", "_first").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy("facility_id", "patient_id").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    merged = longest.withColumn("_covered", F.max("_last").over(earlier)).select(
        "facility_id", F.greatest("_first", F.date_add("_covered", 1)).alias("_first"), "_last"
    )
    unknown = stays.filter("patient_id IS NULL").select("facility_id", "_first", "_last")
    spans = merged.filter(F.col("_first") <= F.col("_last")).unionByName(unknown)
    deltas = (
        spans.select("facility_id", F.col("_first").alias("census_date"), F.lit(1).alias("_d"))
        .unionByName(spans.select("facility_id", F.date_add("_last", 1).alias("census_date"), F.lit(-1).alias("_d")))
        .groupBy("facility_id", "census_date")
        .agg(F.sum("_d").alias("_d"))
    )
    days = (
        deltas.groupBy("facility_id")
        .agg(F.min("census_date").alias("_lo"), F.max("census_date").alias("_hi"))
        .select("facility_id", F.explode(F.sequence("_lo", "_hi")).alias("census_date"))
    )
    per_facility = Window.partitionBy("facility_id").orderBy("census_date").rowsBetween(Window.unboundedPreceding, 0)
    # NULL facility is a group of its own, so the days join null-safely.
    d, x = days.alias("d"), deltas.alias("x")
    same = F.col("d.facility_id").eqNullSafe(F.col("x.facility_id")) & (F.col("d.census_date") == F.col("x.census_date"))
    joined = d.join(x, same, "left").select("d.facility_id", "d.census_date", "x._d")
    return (
        joined.withColumn("in_house", F.sum(F.coalesce("_d", F.lit(0))).over(per_facility).cast("long"))
        .filter(F.col("in_house") > 0)
        .select("facility_id", "census_date", "in_house")
    )


def restated_groups(published: DataFrame, current: DataFrame, before_month: str) -> DataFrame:
    """Groups of two encounter summaries whose figures differ, in months before ``before_month``."""
    group = ["year_month", "encounter_class", "facility_id"]
    figures = ["encounter_count", "readmission_count", "avg_los_days"]
    sides = {"published": published, "current": current}
    rows = [
        df.filter(F.col("year_month") < before_month).select(
            *group, *(F.col(f).alias(f"{own}_{f}") if side == own else F.lit(None).alias(f"{side}_{f}") for f in figures for side in sides)
        )
        for own, df in sides.items()
    ]
    both = rows[0].unionByName(rows[1]).groupBy(*group)
    matched = both.agg(*(F.max(f"{side}_{f}").alias(f"{side}_{f}") for f in figures for side in sides))

    def same(figure: str) -> Column:
        return F.col(f"published_{figure}").eqNullSafe(F.col(f"current_{figure}"))

    close = F.abs(F.col("published_avg_los_days") - F.col("current_avg_los_days")) <= 0.000001
    unchanged = same("encounter_count") & same("readmission_count") & (same("avg_los_days") | F.coalesce(close, F.lit(False)))
    return matched.filter(~unchanged)
