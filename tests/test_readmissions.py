"""Readmission timelines on hand-made stays, and the day-bucket split against a plain window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clinlake.operators import marts
from clinlake.operators.timeline import OrderKey, along_timeline, day_bucket

UTC = dt.timezone.utc
SCHEMA = (
    "encounter_id string, patient_id string, status string, encounter_class string, type_code string, "
    "type_name string, facility_id string, facility_name string, admit_ts timestamp, discharge_ts timestamp"
)


def t(day, hour=8):
    return dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour)


def stay(eid, pid, admit, discharge, cls="IMP", status="finished"):
    return (eid, pid, status, cls, None, None, "fac-1", "A", admit, discharge)


def flags(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.encounter_id: r for r in marts.flag_readmissions(df).collect()}


def test_gap_boundaries(spark):
    rows = [
        stay("a1", "p1", t(0), t(2)),
        stay("a2", "p1", t(2, 20), t(4)),  # same calendar day as the discharge: gap 0
        stay("a3", "p1", t(34), t(35)),  # 30 days after 4
        stay("a4", "p1", t(66), t(67)),  # 31 days after 35
    ]
    got = flags(spark, rows)
    assert [got[e].gap_days for e in ("a1", "a2", "a3", "a4")] == [None, 0, 30, 31]
    assert [got[e].is_readmission for e in ("a1", "a2", "a3", "a4")] == [False, True, True, False]
    assert got["a1"].los_hours == 48.0


def test_overlap_open_previous_and_missing_keys(spark):
    rows = [
        stay("b1", "p2", t(0), t(10)),
        stay("b2", "p2", t(5), t(6)),  # overlaps: negative gap, not a readmission
        stay("b3", "p2", t(20), None),  # open stay
        stay("b4", "p2", t(25), t(26)),  # previous stay is open
        stay("b5", None, t(1), t(2)),
        stay("b6", "p3", None, t(2)),
    ]
    got = flags(spark, rows)
    assert got["b2"].gap_days == -5 and not got["b2"].is_readmission
    assert got["b3"].is_readmission and got["b3"].los_hours is None
    assert got["b4"].previous_discharge_ts is None and not got["b4"].is_readmission
    assert got["b5"].previous_discharge_ts is None and not got["b5"].is_readmission
    assert got["b6"].gap_days is None and not got["b6"].is_readmission


def test_equal_admissions_order_by_encounter_id(spark):
    rows = [stay("c2", "p4", t(0), t(1)), stay("c1", "p4", t(0), t(3)), stay(None, "p4", t(0), t(5))]
    got = marts.flag_readmissions(spark.createDataFrame(rows, SCHEMA)).collect()
    by_id = {r.encounter_id: r for r in got}
    assert by_id["c1"].previous_discharge_ts is None
    assert by_id["c2"].previous_discharge_ts == t(3).replace(tzinfo=None)
    assert by_id[None].previous_discharge_ts == t(1).replace(tzinfo=None)


def test_chains_count_flagged_rows(spark):
    rows = [
        stay("d1", "p5", t(0), t(1)),
        stay("d2", "p5", t(10), t(11)),
        stay("d3", "p5", t(20), t(21)),
        stay("d4", "p5", t(90), t(91)),
        stay("d5", "p5", t(100), None),
    ]
    flagged = marts.flag_readmissions(spark.createDataFrame(rows, SCHEMA))
    chains = {r.first_encounter_id: r for r in marts.readmission_chains(flagged).collect()}
    assert set(chains) == {"d1", "d4"}
    assert chains["d1"].encounters == 3 and chains["d4"].encounters == 2
    assert chains["d4"].last_discharge_ts is None
    flagged_rows = flagged.filter("is_readmission AND patient_id IS NOT NULL").count()
    assert sum(c.encounters - 1 for c in chains.values()) == flagged_rows


def test_day_buckets_equal_plain_window_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(50)}"
        ts = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=rng.randrange(60 * 24 * 40))
        rows.append((key, ts, f"r{i:05d}", rng.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "k string, ts timestamp, rid string, v int").repartition(5)
    order = [OrderKey("ts"), OrderKey("rid", nulls_last=True)]
    got = along_timeline(df, "k", order, day_bucket("ts"), previous=["v", "rid"], running_sums=["v"], position="pos")
    w = Window.partitionBy("k").orderBy("ts", "rid")
    expected = df.select(
        "rid",
        F.row_number().over(w).alias("pos"),
        F.lag("v").over(w).alias("prev_v"),
        F.lag("rid").over(w).alias("prev_rid"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("cum_v"),
    )
    left = sorted(tuple(r) for r in got.select("rid", "pos", "prev_v", "prev_rid", "cum_v").collect())
    right = sorted(tuple(r) for r in expected.collect())
    assert left == right


def test_daily_census_midnights(spark):
    as_of = dt.datetime(2025, 1, 6, tzinfo=UTC)
    rows = [
        stay("m1", "p1", dt.datetime(2025, 1, 1, 0, 0, tzinfo=UTC), dt.datetime(2025, 1, 3, 0, 0, tzinfo=UTC)),
        stay("m2", "p2", dt.datetime(2025, 1, 2, 23, 0, tzinfo=UTC), dt.datetime(2025, 1, 3, 1, 0, tzinfo=UTC)),
        stay("m3", "p3", dt.datetime(2025, 1, 4, 12, 0, tzinfo=UTC), None, status="in-progress"),
        stay("m4", "p4", dt.datetime(2025, 1, 2, 12, 0, tzinfo=UTC), dt.datetime(2025, 1, 2, 11, 0, tzinfo=UTC)),
    ]
    got = {(r.census_date.isoformat(), r.in_house) for r in marts.daily_census(spark.createDataFrame(rows, SCHEMA), as_of).collect()}
    # m1 is in at the midnight of the 2nd only (admitted at, and discharged at, a midnight);
    # m2 spans the midnight of the 3rd; m3 is open from the 5th to as_of; m4 is impossible.
    assert got == {("2025-01-02", 1), ("2025-01-03", 1), ("2025-01-05", 1), ("2025-01-06", 1)}


def test_daily_census_counts_patients_in_beds_once(spark):
    rows = [
        stay("a1", "a", t(0), t(3)),
        stay("a2", "a", t(1), t(2)),
        stay("a3", "a", t(2), t(4)),
        stay("b", "b", t(0), t(4), status="cancelled"),
        stay("c", "c", t(0), t(4), cls="VR"),
        stay("d", "d", t(0), None),
        stay("e", None, t(3), t(4)),
        stay("f", None, t(3), t(4)),
    ]
    got = [(r.census_date.day, r.in_house) for r in marts.daily_census(spark.createDataFrame(rows, SCHEMA), t(9)).collect()]
    # Patient a stays from the 1st to the 5th over three stays; e and f are two unknown patients.
    assert sorted(got) == [(2, 1), (3, 1), (4, 1), (5, 3)]
