"""Gold jobs: readmissions, encounter marts and population-health marts."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import marts as ops
from clinlake.operators import silver
from clinlake.operators.asof import version_as_of
from clinlake.operators.measurements import normalize_units
from clinlake.operators.research import research_events
from clinlake.operators.stays import measurements_by_stay
from clinlake.operators.versions import ingested_by, version_history
from clinlake.plans.measurements import OBSERVATION_UNIT_NORMALIZATION_SQL
from clinlake.plans.silver import DEDUP_OBSERVATIONS_SQL, SILVER_ENCOUNTERS_SQL, SILVER_PATIENTS_SQL
from clinlake.plans.sql_parts import age_band, los_hours, utc_date, year_month
from clinlake.plans.versions import PATIENT_VERSION_HISTORY_SQL
from clinlake.sources.tables import read_table

DEFAULT_AS_OF_DATE = dt.date(2026, 1, 1)
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_CUTOFF = dt.datetime(2025, 7, 2, tzinfo=dt.timezone.utc)


def _encounters(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_encounters(read_table(spark, root, "fhir_encounter"))


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_patients(read_table(spark, root, "fhir_patient"))


def readmission_flag(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Every encounter on its patient's timeline, with the 30-day readmission flag."""
    return ops.flag_readmissions(_encounters(spark, root), days).select(*ops.READMISSION_COLUMNS)


def encounter_summary(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Monthly encounter volume, mean stay and readmissions by class and facility."""
    return ops.encounter_summary(ops.flag_readmissions(_encounters(spark, root), days))


def encounter_volume(spark: SparkSession, root: str) -> DataFrame:
    """Encounter counts by month, facility and encounter type."""
    return ops.encounter_volume(_encounters(spark, root))


def avg_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    """Mean length of stay in days by encounter class."""
    return ops.avg_length_of_stay(_encounters(spark, root))


def readmission_rate(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Share of 30-day readmissions by month and encounter class."""
    return ops.readmission_rate(ops.flag_readmissions(_encounters(spark, root), days))


def inpatient_readmission_rate(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Inpatient-only readmission rate by month and facility."""
    return ops.inpatient_readmission_rate(_encounters(spark, root), days)


def readmission_chains(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Episodes of back-to-back readmissions, one row per episode of two or more stays."""
    return ops.readmission_chains(ops.flag_readmissions(_encounters(spark, root), days))


def patient_utilization(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per-patient utilization profile."""
    return ops.patient_utilization(ops.flag_readmissions(_encounters(spark, root), days))


def patient_demographics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Patients by age band, gender and state."""
    return ops.patient_demographics(_patients(spark, root), as_of)


def population_breakdown(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Age band, geography and gender distributions in one result."""
    return ops.population_breakdown(_patients(spark, root), as_of)


def encounters_with_patients(spark: SparkSession, root: str) -> DataFrame:
    """Encounters with their patient's demographics; unknown patients keep NULLs."""
    return ops.encounters_with_patients(_encounters(spark, root), _patients(spark, root))


def patient_version_at_admission(spark: SparkSession, root: str) -> DataFrame:
    """Every stay with the demographics that were valid when it began."""
    history = version_history(read_table(spark, root, "fhir_patient"))
    demographics = history.select("patient_id", "valid_from", "last_name", "gender", "birth_date", "city", "state", "postal_code")
    stays = _encounters(spark, root).select("encounter_id", "patient_id", "admit_ts")
    return version_as_of(stays, demographics, "patient_id", "admit_ts", "valid_from")


def encounter_volume_by_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and distinct patients by year, age band at admission and gender."""
    return ops.encounter_volume_by_demographics(
        ops.encounters_with_patients(_encounters(spark, root), _patients(spark, root))
    )


def open_encounters(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stays still open at ``as_of``, per facility."""
    return ops.open_encounters(_encounters(spark, root), as_of)


def facility_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Facility dimension derived from encounters."""
    return ops.facility_dimension(_encounters(spark, root))


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients per month and facility."""
    return ops.approx_distinct_patients(_encounters(spark, root))


def approx_length_of_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile stay per class."""
    return ops.approx_length_of_stay_quantiles(ops.flag_readmissions(_encounters(spark, root)))


def patient_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One ordered timeline per patient of admissions and measurements."""
    observations = silver.dedup_observations(silver.silver_observations(read_table(spark, root, "fhir_observation")))
    return ops.patient_event_timeline(_encounters(spark, root), observations)


_TIMELINE_ORDER_SQL = ", ".join(
    ["admit_ts ASC"] + [f"{o.column} ASC NULLS LAST" for o in ops.TIMELINE_ORDER[1:]]
)

def _readmission_flag_sql(encounters_sql: str) -> str:
    """Readmission flag (30 days) over the encounter rows that ``encounters_sql`` selects."""
    return f"""
WITH silver_encounters AS ({encounters_sql}),
placed AS (
  SELECT *, lag(discharge_ts) OVER (PARTITION BY patient_id ORDER BY {_TIMELINE_ORDER_SQL}) AS previous_discharge_ts
  FROM silver_encounters WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
  UNION ALL
  SELECT *, CAST(NULL AS TIMESTAMPTZ) AS previous_discharge_ts
  FROM silver_encounters WHERE patient_id IS NULL OR admit_ts IS NULL
),
gaps AS (
  SELECT *, CAST(date_diff('day', {utc_date("previous_discharge_ts")}, {utc_date("admit_ts")}) AS INTEGER) AS gap_days
  FROM placed
)
SELECT encounter_id, patient_id, encounter_class, facility_id, admit_ts, discharge_ts,
       {los_hours("admit_ts", "discharge_ts")} AS los_hours,
       previous_discharge_ts, gap_days,
       coalesce(gap_days BETWEEN 0 AND 30, false) AS is_readmission
FROM gaps
"""


READMISSION_FLAG_SQL = _readmission_flag_sql(SILVER_ENCOUNTERS_SQL)

ENCOUNTER_SUMMARY_SQL = f"""
WITH flagged AS ({READMISSION_FLAG_SQL})
SELECT {year_month("admit_ts")} AS year_month, encounter_class, facility_id,
       count(*) AS encounter_count,
       avg(los_hours / 24.0) AS avg_los_days,
       count(*) FILTER (WHERE is_readmission) AS readmission_count,
       count(*) FILTER (WHERE is_readmission) / count(*) AS readmission_rate
FROM flagged GROUP BY ALL
"""

ENCOUNTER_VOLUME_SQL = f"""
WITH silver_encounters AS ({SILVER_ENCOUNTERS_SQL})
SELECT {year_month("admit_ts")} AS year_month, facility_id, type_code, count(*) AS encounter_count
FROM silver_encounters GROUP BY ALL
"""

AVG_LENGTH_OF_STAY_SQL = f"""
WITH silver_encounters AS ({SILVER_ENCOUNTERS_SQL})
SELECT encounter_class, count(*) AS encounter_count,
       count({los_hours("admit_ts", "discharge_ts")}) AS stays_counted,
       avg({los_hours("admit_ts", "discharge_ts")} / 24.0) AS avg_los_days
FROM silver_encounters GROUP BY ALL
"""

READMISSION_RATE_SQL = f"""
WITH flagged AS ({READMISSION_FLAG_SQL})
SELECT {year_month("admit_ts")} AS year_month, encounter_class, count(*) AS encounter_count,
       count(*) FILTER (WHERE is_readmission) AS readmission_count,
       count(*) FILTER (WHERE is_readmission) / count(*) AS readmission_rate
FROM flagged GROUP BY ALL
"""

INPATIENT_READMISSION_RATE_SQL = f"""
WITH flagged AS ({_readmission_flag_sql(f"SELECT * FROM ({SILVER_ENCOUNTERS_SQL}) WHERE encounter_class = 'IMP'")})
SELECT {year_month("admit_ts")} AS year_month, facility_id, count(*) AS encounter_count,
       count(*) FILTER (WHERE is_readmission) AS readmission_count,
       count(*) FILTER (WHERE is_readmission) / count(*) AS readmission_rate
FROM flagged GROUP BY ALL
"""

PATIENT_UTILIZATION_SQL = f"""
WITH flagged AS ({READMISSION_FLAG_SQL})
SELECT patient_id, count(*) AS encounters,
       count(*) FILTER (WHERE encounter_class = 'IMP') AS inpatient_stays,
       coalesce(sum(los_hours / 24.0) FILTER (WHERE encounter_class = 'IMP'), 0.0) AS inpatient_days,
       count(*) FILTER (WHERE encounter_class = 'EMER') AS emergency_visits,
       count(*) FILTER (WHERE is_readmission) AS readmissions,
       max(admit_ts) AS last_admit_ts
FROM flagged WHERE patient_id IS NOT NULL GROUP BY patient_id
"""

READMISSION_CHAINS_SQL = f"""
WITH silver_encounters AS ({SILVER_ENCOUNTERS_SQL}),
flagged AS (
  SELECT *, coalesce(date_diff('day', {utc_date("previous_discharge_ts")}, {utc_date("admit_ts")}) BETWEEN 0 AND 30, false) AS is_readmission
  FROM (
    SELECT *, lag(discharge_ts) OVER (PARTITION BY patient_id ORDER BY {_TIMELINE_ORDER_SQL}) AS previous_discharge_ts
    FROM silver_encounters WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
  )
),
episodes AS (
  SELECT *, sum(CASE WHEN is_readmission THEN 0 ELSE 1 END) OVER (PARTITION BY patient_id ORDER BY {_TIMELINE_ORDER_SQL}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode,
         row_number() OVER (PARTITION BY patient_id ORDER BY {_TIMELINE_ORDER_SQL}) AS pos
  FROM flagged
)
SELECT patient_id, arg_min_null(encounter_id, pos) AS first_encounter_id, min(admit_ts) AS first_admit_ts,
       arg_max_null(discharge_ts, pos) AS last_discharge_ts, count(*) AS encounters
FROM episodes GROUP BY patient_id, episode HAVING count(*) >= 2
"""

PATIENT_DEMOGRAPHICS_SQL = f"""
WITH silver_patients AS ({SILVER_PATIENTS_SQL})
SELECT {age_band("birth_date", "DATE '2026-01-01'")} AS age_band, gender, state, count(*) AS patient_count
FROM silver_patients GROUP BY ALL
"""

POPULATION_BREAKDOWN_SQL = f"""
WITH silver_patients AS ({SILVER_PATIENTS_SQL}),
banded AS (SELECT {age_band("birth_date", "DATE '2026-01-01'")} AS age_band, state, postal_code, gender FROM silver_patients)
SELECT 'age_band' AS breakdown, age_band, NULL::VARCHAR AS state, NULL::VARCHAR AS postal_code, NULL::VARCHAR AS gender, count(*) AS patient_count FROM banded GROUP BY age_band
UNION ALL
SELECT 'geography', NULL, state, postal_code, NULL, count(*) FROM banded GROUP BY state, postal_code
UNION ALL
SELECT 'gender', NULL, NULL, NULL, gender, count(*) FROM banded GROUP BY gender
"""

ENCOUNTERS_WITH_PATIENTS_SQL = f"""
WITH silver_encounters AS ({SILVER_ENCOUNTERS_SQL}),
silver_patients AS ({SILVER_PATIENTS_SQL})
SELECT e.encounter_id, e.patient_id, e.encounter_class, e.facility_id, e.admit_ts,
       p.gender, p.birth_date, p.state,
       {age_band("p.birth_date", utc_date("e.admit_ts"))} AS age_band
FROM silver_encounters e LEFT JOIN (SELECT * FROM silver_patients WHERE patient_id IS NOT NULL) p
  ON e.patient_id = p.patient_id
"""

ENCOUNTER_VOLUME_BY_DEMOGRAPHICS_SQL = f"""
WITH ewp AS ({ENCOUNTERS_WITH_PATIENTS_SQL})
SELECT CAST(year({utc_date("admit_ts")}) AS INTEGER) AS year, age_band, gender,
       count(*) AS encounter_count, count(DISTINCT patient_id) AS patient_count
FROM ewp GROUP BY ALL
"""

OPEN_ENCOUNTERS_SQL = f"""
WITH silver_encounters AS ({SILVER_ENCOUNTERS_SQL})
SELECT facility_id, count(*) AS open_encounters, min(admit_ts) AS oldest_admit_ts,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(min(admit_ts))) / 86400000000.0) AS BIGINT) AS max_open_days
FROM silver_encounters
WHERE status = 'in-progress' AND discharge_ts IS NULL AND admit_ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY facility_id
"""

FACILITY_DIMENSION_SQL = f"""
WITH silver_encounters AS ({SILVER_ENCOUNTERS_SQL}),
names AS (
  SELECT facility_id, trim(facility_name) AS name, count(*) AS n FROM silver_encounters
  WHERE facility_id IS NOT NULL AND facility_name IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT facility_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY n DESC, name ASC) AS rn FROM names
  ) WHERE rn = 1
)
SELECT e.facility_id, b.name AS facility_name, count(DISTINCT e.facility_name) AS name_variants,
       count(*) AS encounter_count, min(e.admit_ts) AS first_admit_ts, max(e.admit_ts) AS last_admit_ts
FROM silver_encounters e LEFT JOIN best b ON e.facility_id = b.facility_id
WHERE e.facility_id IS NOT NULL GROUP BY e.facility_id, b.name
"""

PATIENT_EVENT_TIMELINE_SQL = f"""
WITH events AS (
  SELECT patient_id, admit_ts AS event_ts, 'encounter' AS event_type, encounter_id AS record_id, encounter_class AS code
  FROM ({SILVER_ENCOUNTERS_SQL}) WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
  UNION ALL
  SELECT patient_id, effective_datetime, 'observation', observation_id, loinc_code
  FROM ({DEDUP_OBSERVATIONS_SQL}) WHERE patient_id IS NOT NULL AND effective_datetime IS NOT NULL
)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_ts, event_type, record_id ASC NULLS LAST, code ASC NULLS LAST) AS seq,
       event_ts, event_type, record_id, code
FROM events
"""


def encounter_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Stays admitted before the same patient's previous stay was discharged."""
    return ops.encounter_overlaps(ops.flag_readmissions(_encounters(spark, root)))


ENCOUNTER_OVERLAPS_SQL = f"""
SELECT encounter_id, patient_id, encounter_class, facility_id, admit_ts, previous_discharge_ts,
       (epoch_us(previous_discharge_ts) - epoch_us(admit_ts)) / 3600000000.0 AS overlap_hours
FROM ({READMISSION_FLAG_SQL}) WHERE previous_discharge_ts > admit_ts
"""


def facility_daily_census(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Patients in house at each UTC midnight per facility, up to ``as_of``."""
    return ops.daily_census(_encounters(spark, root), as_of)


FACILITY_DAILY_CENSUS_SQL = f"""
WITH s AS (
  SELECT facility_id, patient_id, admit_ts, discharge_ts FROM ({SILVER_ENCOUNTERS_SQL})
  WHERE admit_ts IS NOT NULL AND admit_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND (discharge_ts >= admit_ts OR (discharge_ts IS NULL AND status = 'in-progress'))
    AND encounter_class IN ('IMP', 'ACUTE', 'NONAC', 'OBSENC', 'SS')
    AND (status IS NULL OR status NOT IN ('planned', 'cancelled', 'entered-in-error'))
),
m AS (
  SELECT facility_id, patient_id, CAST(d AS DATE) AS census_date
  FROM s, generate_series({utc_date("admit_ts")} + 1, DATE '2026-01-01', INTERVAL 1 DAY) g(d)
  WHERE (CAST(d AS DATE) || ' 00:00:00+00')::TIMESTAMPTZ > admit_ts
    AND (discharge_ts IS NULL OR (CAST(d AS DATE) || ' 00:00:00+00')::TIMESTAMPTZ < discharge_ts)
)
SELECT facility_id, census_date, count(DISTINCT patient_id) + count(*) FILTER (WHERE patient_id IS NULL) AS in_house
FROM m GROUP BY ALL
"""


def encounter_summary_restatements(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly encounter figures that changed since those published at ``cutoff``."""
    bronze = read_table(spark, root, "fhir_encounter")
    published, current = (
        ops.encounter_summary(ops.flag_readmissions(silver.silver_encounters(rows))) for rows in (ingested_by(bronze, cutoff), bronze)
    )
    month = cutoff.astimezone(dt.timezone.utc).strftime("%Y-%m")
    return ops.restated_groups(published, current, month)


ENCOUNTER_SUMMARY_RESTATEMENTS_SQL = f"""
WITH p AS (
  WITH fhir_encounter AS (SELECT * FROM fhir_encounter WHERE _ingest_timestamp <= TIMESTAMPTZ '2025-07-02 00:00:00+00')
  SELECT * FROM ({ENCOUNTER_SUMMARY_SQL})
),
c AS (SELECT * FROM ({ENCOUNTER_SUMMARY_SQL}))
SELECT coalesce(p.year_month, c.year_month) AS year_month, coalesce(p.encounter_class, c.encounter_class) AS encounter_class,
       coalesce(p.facility_id, c.facility_id) AS facility_id,
       p.encounter_count AS published_encounter_count, c.encounter_count AS current_encounter_count,
       p.readmission_count AS published_readmission_count, c.readmission_count AS current_readmission_count,
       p.avg_los_days AS published_avg_los_days, c.avg_los_days AS current_avg_los_days
FROM p FULL JOIN c ON p.year_month = c.year_month AND coalesce(p.encounter_class, '?') = coalesce(c.encounter_class, '?')
  AND coalesce(p.facility_id, '?') = coalesce(c.facility_id, '?')
WHERE coalesce(p.year_month, c.year_month) < '2025-07'
  AND (p.encounter_count IS DISTINCT FROM c.encounter_count OR p.readmission_count IS DISTINCT FROM c.readmission_count
       OR (p.avg_los_days IS NULL) <> (c.avg_los_days IS NULL) OR abs(p.avg_los_days - c.avg_los_days) > 0.000001)
"""


def encounter_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Measurements taken during each stay, by code and unit."""
    observations = normalize_units(silver.dedup_observations(silver.silver_observations(read_table(spark, root, "fhir_observation"))))
    return measurements_by_stay(observations, _encounters(spark, root))


ENCOUNTER_VITALS_SQL = f"""
WITH m AS (
  SELECT row_number() OVER () AS i, * FROM ({OBSERVATION_UNIT_NORMALIZATION_SQL})
  WHERE patient_id IS NOT NULL AND loinc_code IS NOT NULL AND effective_datetime IS NOT NULL AND value_numeric IS NOT NULL
    AND status IN ('final', 'amended', 'corrected')
),
s AS (
  SELECT * FROM ({SILVER_ENCOUNTERS_SQL})
  WHERE encounter_id IS NOT NULL AND (status IS NULL OR status NOT IN ('planned', 'cancelled', 'entered-in-error'))
),
held AS (
  SELECT m.*, s.encounter_id FROM m JOIN s ON m.patient_id = s.patient_id AND m.effective_datetime >= s.admit_ts
    AND (m.effective_datetime <= s.discharge_ts OR (s.discharge_ts IS NULL AND s.status = 'in-progress'))
  QUALIFY row_number() OVER (PARTITION BY i ORDER BY s.admit_ts DESC, s.encounter_id DESC) = 1
)
SELECT encounter_id, any_value(patient_id) AS patient_id, loinc_code, value_unit, count(*) AS measurements,
       min(value_numeric) AS min_value, max(value_numeric) AS max_value,
       first(value_numeric ORDER BY effective_datetime, value_numeric) AS first_value,
       last(value_numeric ORDER BY effective_datetime, value_numeric) AS last_value
FROM held GROUP BY encounter_id, loinc_code, value_unit
"""


def research_extract(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """De-identified events of all known patients.

    Pass the same ``secret`` to link extracts to each other.  Without one, a new
    one is drawn and forgotten.
    """
    observations = silver.dedup_observations(silver.silver_observations(read_table(spark, root, "fhir_observation")))
    return research_events(_patients(spark, root), _encounters(spark, root), observations, secret or secrets.token_bytes(32))

PATIENT_VERSION_AT_ADMISSION_SQL = f"""
WITH v AS ({PATIENT_VERSION_HISTORY_SQL}),
firsts AS (SELECT patient_id, min(valid_from) AS first_from FROM v GROUP BY patient_id)
SELECT e.encounter_id, e.patient_id, e.admit_ts, v.valid_from, v.last_name, v.gender, v.birth_date, v.city, v.state, v.postal_code
FROM ({SILVER_ENCOUNTERS_SQL}) e
LEFT JOIN firsts f ON f.patient_id = e.patient_id
LEFT JOIN v ON v.patient_id = e.patient_id AND greatest(e.admit_ts, f.first_from) >= v.valid_from
           AND (v.valid_to IS NULL OR greatest(e.admit_ts, f.first_from) < v.valid_to) AND e.admit_ts IS NOT NULL
"""
