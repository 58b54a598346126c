"""Clinical calendar arithmetic: UTC dates, months, stays, gaps and ages.

Calendar fields are computed from the instant itself, not from the session
time zone, so month and day boundaries are UTC whatever the cluster's setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Age bands of the population-health marts: (label, lowest age in the band).
AGE_BANDS = (("0-17", 0), ("18-34", 18), ("35-49", 35), ("50-64", 50), ("65+", 65))
UNKNOWN_AGE_BAND = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' of an instant's UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def los_hours(admit: Column | str, discharge: Column | str) -> Column:
    """Hours from admission to discharge; NULL when open, unknown or negative."""
    admit, discharge = _col(admit), _col(discharge)
    span = F.unix_micros(discharge) - F.unix_micros(admit)
    return F.when(span >= 0, span / F.lit(float(MICROS_PER_HOUR)))


def gap_days(later: Column | str, earlier: Column | str) -> Column:
    """UTC calendar days from ``earlier`` to ``later`` (negative when they overlap)."""
    return F.datediff(utc_date(later), utc_date(earlier))


def age_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Completed years at ``as_of``: the year difference, less one before the birthday.

    A 29 February birthday is reached on 1 March in other years.
    """
    b, a = _col(birth_date), _col(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_band(birth_date: Column | str, as_of: Column | str) -> Column:
    """Age band at ``as_of``; 'unknown' for a missing or future birth date."""
    b, a = _col(birth_date), _col(as_of)
    age = age_years(b, a)
    expr = F.when(b.isNull() | a.isNull() | (b > a), F.lit(UNKNOWN_AGE_BAND))
    for (label, _low), (_next_label, next_low) in zip(AGE_BANDS, AGE_BANDS[1:]):
        expr = expr.when(age < next_low, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][0]))
