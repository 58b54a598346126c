"""Measurements linked to stays: a busy patient's overlapping stays stay bounded, and the one admitted last counts."""

from __future__ import annotations

import datetime as dt

from clinlake.operators import stays

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)


def test_overlapping_stays_take_one_row_per_entry(spark):
    # Made-up stays, admitted an hour apart, that all last 100 days.
    rows = [("p", START + dt.timedelta(hours=i), START + dt.timedelta(days=100, hours=i), f"e{i:02d}") for i in range(40)]
    listed = stays._listed(spark.createDataFrame(rows, "patient_id string, admit_ts timestamp, end_ts timestamp, encounter_id string"))
    found = {(row["whole"], row["at"]): [stay["encounter_id"] for stay in row["stays"] if stay] for row in listed.collect()}
    assert len(found) == listed.count()
    assert max(map(len, found.values())) <= 25
    assert [ids for (whole, _), ids in found.items() if whole] == [["e39"]] * sum(whole for whole, _ in found)


def test_measurement_belongs_to_the_holding_stay_admitted_last(spark):
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    held = [("long", START, START + 90 * day), ("later", START + day, START + 80 * day), ("short", START + 40 * day, START + 40 * day + hour), ("twin", START + day, START + 2 * day)]
    encounters = spark.createDataFrame(
        [(name, "p", "finished", start, end) for name, start, end in held] + [("open", "p", "in-progress", START + 100 * day, None)],
        "encounter_id string, patient_id string, status string, admit_ts timestamp, discharge_ts timestamp",
    )
    times = [START - hour, START, START + day, START + 2 * day + hour, START + 40 * day, START + 40 * day + 2 * hour, START + 85 * day, START + 95 * day, START + 170 * day]
    observations = spark.createDataFrame(
        [("p", "final", "c", "u", float(i), at) for i, at in enumerate(times)] * 2,
        "patient_id string, status string, loinc_code string, value_unit string, value_numeric double, effective_datetime timestamp",
    )
    found = {row["encounter_id"]: (row["measurements"], row["first_value"], row["last_value"]) for row in stays.measurements_by_stay(observations, encounters).collect()}
    assert found == {"long": (4, 1.0, 6.0), "twin": (2, 2.0, 2.0), "later": (4, 3.0, 5.0), "short": (2, 4.0, 4.0), "open": (2, 8.0, 8.0)}
