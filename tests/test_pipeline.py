"""The whole flow on invented export lines: gate pass, gate failure, layers rebuilt alone."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from clinlake.plans import pipeline
from clinlake.sources.tables import read_table

UTC = dt.timezone.utc
SCHEMA = "source_file string, line_number long, batch_id string, resource_type string, exported_at timestamp, line string"
EXPORTED = dt.datetime(2025, 3, 1, tzinfo=UTC)


def clean_lines():
    """A small invented export: three patients, their stays and measurements."""
    patients = [
        {"resourceType": "Patient", "id": f"p{i}", "gender": g, "birthDate": b, "identifier": [{"system": "urn:example:mrn", "value": f"M{i}"}],
         "name": [{"family": f"Fam{i}", "given": [f"Giv{i}"]}], "address": [{"city": "Town", "state": "CA", "postalCode": "01234", "country": "US"}]}
        for i, (g, b) in enumerate([("female", "1980-02-29"), ("male", "1950-07-01"), ("other", "2010")])
    ]
    stays = [
        ("e1", "p0", "IMP", "2025-01-05T08:00:00Z", "2025-01-08T08:00:00Z"),
        ("e2", "p0", "IMP", "2025-01-20T08:00:00Z", "2025-01-21T08:00:00Z"),
        ("e3", "p1", "AMB", "2025-02-01T09:00:00+01:00", "2025-02-01T10:00:00+01:00"),
        ("e4", "p2", "EMER", "2025-02-10T23:30:00-05:00", None),
    ]
    encounters = [
        {"resourceType": "Encounter", "id": e, "status": "finished" if end else "in-progress", "class": {"code": c},
         "subject": {"reference": f"Patient/{p}"}, "period": {"start": s, **({"end": end} if end else {})},
         "serviceProvider": {"reference": "Organization/fac-1", "display": "General"}}
        for e, p, c, s, end in stays
    ]
    observations = [
        {"resourceType": "Observation", "id": f"o{i}", "status": "final", "subject": {"reference": f"Patient/p{i % 3}"},
         "code": {"coding": [{"system": "urn:example:loinc", "code": "8867-4", "display": "Heart rate"}]},
         "effectiveDateTime": "2025-01-1%dT10:00:00Z" % i, "valueQuantity": {"value": 60 + i, "unit": "bpm"}}
        for i in range(6)
    ]
    rows = []
    for kind, docs in (("Patient", patients), ("Encounter", encounters), ("Observation", observations)):
        for n, doc in enumerate(docs, start=1):
            rows.append((f"/landing/b1/{kind}.000.ndjson", n, "b1", kind, EXPORTED, json.dumps(doc)))
    rows.append(("/landing/b1/Observation.000.ndjson", 99, "b1", "Observation", EXPORTED, '{"resourceType": "Obs'))
    return rows


def test_clean_run_writes_every_layer(spark, tmp_path):
    target = str(tmp_path / "run")
    log = pipeline.run_pipeline(spark, spark.createDataFrame(clean_lines(), SCHEMA), target)
    written = {(layer, table): n for layer, table, _s, _e, n in log.entries}
    assert written[("bronze", "patient")] == 3 and written[("bronze", "encounter")] == 4
    assert written[("quarantine", "rejected_lines")] == 1
    assert written[("silver", "observations")] == 6
    assert ("gold", "encounter_summary") in written and ("gold", "patient_demographics") in written
    assert os.path.isdir(os.path.join(target, "gold", "encounter_summary.parquet", "year_month=2025-01"))
    summary = {(r.year_month, r.encounter_class): r for r in read_table(spark, f"{target}/gold", "encounter_summary").collect()}
    assert summary[("2025-01", "IMP")].readmission_count == 1
    assert summary[("2025-02", "EMER")].avg_los_days is None
    history = read_table(spark, target, "run_history").collect()
    assert len(history) == len(log.entries) and {r.status for r in history} == {"succeeded"}

    # Rebuilding Silver alone from the stored Bronze gives the same Silver.
    before = sorted(map(tuple, read_table(spark, f"{target}/silver", "encounters").collect()), key=str)
    pipeline.run_silver(spark, target, pipeline.RunLog(run_id=1))
    after = sorted(map(tuple, read_table(spark, f"{target}/silver", "encounters").collect()), key=str)
    assert before == after
