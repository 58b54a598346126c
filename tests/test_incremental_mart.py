"""Batch-by-batch mart maintenance equals a full rebuild after every batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinlake.operators import marts, silver
from clinlake.plans import incremental
from clinlake.sources.tables import read_table
from tests.frames import data_root, multiset


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


def test_each_batch_and_restart(spark, tmp_path):
    bronze = read_table(spark, data_root("sf0.001"), "fhir_encounter")
    state = str(tmp_path / "state")
    batches = incremental.pending_batches(spark, bronze, state)
    # A first run loads most of the history at once, as an initial load.
    incremental.apply_pending(spark, bronze, state, max_batches=len(batches) - 3, batches_per_step=len(batches) - 3)
    for step in range(3):
        applied = incremental.apply_pending(spark, bronze, state, max_batches=1)
        assert len(applied) == 1
        upto = bronze.filter(F.col("_batch_id").isin(batches[: len(batches) - 3 + step + 1]))
        expected = marts.encounter_summary(marts.flag_readmissions(silver.silver_encounters(upto)))
        assert rows(incremental.read_mart(spark, state)) == rows(expected.select(*incremental.MART_COLUMNS))
    assert incremental.apply_pending(spark, bronze, state) == []


def test_month_emptied_by_a_later_version(spark, tmp_path):
    import datetime as dt

    utc = dt.timezone.utc
    schema = (
        "resourceType string, id string, status string, class struct<system:string,code:string,display:string>, "
        "subject struct<reference:string>, period struct<start:string,end:string>, "
        "serviceProvider struct<reference:string,display:string>, _ingest_timestamp timestamp, _batch_id string"
    )

    def stay(eid, start, end, ts, batch):
        return ("Encounter", eid, "finished", (None, "IMP", None), ("Patient/p1",), (start, end), ("Organization/f1", "F"), ts, batch)

    # The only stay of January is re-sent with a February admission.
    rows = [
        stay("e1", "2025-01-10T08:00:00Z", "2025-01-12T08:00:00Z", dt.datetime(2025, 1, 31, tzinfo=utc), "b1"),
        stay("e2", "2025-03-01T08:00:00Z", "2025-03-02T08:00:00Z", dt.datetime(2025, 3, 31, tzinfo=utc), "b2"),
        stay("e1", "2025-02-10T08:00:00Z", "2025-02-12T08:00:00Z", dt.datetime(2025, 4, 30, tzinfo=utc), "b3"),
    ]
    bronze = spark.createDataFrame(rows, schema)
    state = str(tmp_path / "state")
    for _ in range(3):
        incremental.apply_pending(spark, bronze, state, max_batches=1)
    got = {(r.year_month, r.encounter_count) for r in incremental.read_mart(spark, state).collect()}
    assert got == {("2025-02", 1), ("2025-03", 1)}


def test_only_changed_months_are_read_and_history_stays_in_place(spark, tmp_path, capsys):
    bronze = read_table(spark, data_root("sf0.001"), "fhir_encounter")
    state = str(tmp_path / "state")
    batches = incremental.pending_batches(spark, bronze, state)
    incremental.apply_pending(spark, bronze, state, max_batches=len(batches) - 1, batches_per_step=len(batches))
    changed, _ = incremental.changed_months(spark, bronze.filter(F.col("_batch_id") == batches[-1]), state)[incremental.FLAGGED]
    capsys.readouterr()
    changed.explain()
    plan = capsys.readouterr().out
    joins = [line.split("Join")[0].split()[-1] for line in plan.splitlines() if "Join " in line]
    assert joins and set(joins) == {"BroadcastHash"}
    assert any("year_month" in line.partition("PartitionFilters: [")[2].partition("]")[0] for line in plan.splitlines())
