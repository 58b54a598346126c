"""Parsing of FHIR primitive values: dates, instants, references, null tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that upstream serialisers emit instead of a missing value; compared
# after trimming spaces, case-sensitively (so the surname "Null" is kept).
NULL_TOKENS = ("", "null")

# An instant: date, 'T', time with an optional fraction of up to six digits,
# then 'Z' or a numeric offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
# A calendar date alone, read as midnight UTC when an instant is expected.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Partial FHIR dates: a year, or a year and month.
YEAR_PATTERN = r"^[0-9]{4}$"
YEAR_MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"
# A date followed by 'T' and a time of day; only the date part is used.
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# 'Patient/<id>', optionally behind an http(s) base URL ending in '/', optionally
# followed by a version suffix '/_history/<n>'.  The id is 1 to 64 letters,
# digits, '-' or '.'.
PATIENT_REFERENCE_PATTERN = r"^(?:https?://.*/)?Patient/([A-Za-z0-9.\-]{1,64})(?:/_history/[0-9]+)?$"

ORGANIZATION_PREFIX = "Organization/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token_to_null(c: Column | str) -> Column:
    """NULL when the trimmed value is empty or exactly 'null'; otherwise the value unchanged."""
    c = _col(c)
    return F.when(~F.trim(c).isin(*NULL_TOKENS), c)


def parse_instant(c: Column | str) -> Column:
    """ISO 8601 instant to a timestamp (converted to UTC); a bare date is midnight UTC.

    Any other spelling, or an impossible date or time, gives NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))
        .when(c.rlike(DATE_PATTERN), F.concat(c, F.lit("T00:00:00Z")).try_cast("timestamp"))
    )


def parse_fhir_date(c: Column | str) -> Column:
    """FHIR date to a DATE: full dates, 'YYYY-MM' (first of month), 'YYYY' (1 January),
    or a date-time (its date).  Anything else, or an impossible date, gives NULL."""
    c = _col(c)
    text = (
        F.when(c.rlike(DATE_PATTERN), c)
        .when(c.rlike(YEAR_MONTH_PATTERN), F.concat(c, F.lit("-01")))
        .when(c.rlike(YEAR_PATTERN), F.concat(c, F.lit("-01-01")))
        .when(c.rlike(DATE_TIME_PATTERN), F.substring(c, 1, 10))
    )
    return text.try_cast("date")


def patient_key(reference: Column | str) -> Column:
    """The patient id named by a subject reference, or NULL if it names no patient."""
    # The id is never empty, so an empty extraction means no match.
    return F.nullif(F.regexp_extract(_col(reference), PATIENT_REFERENCE_PATTERN, 1), F.lit(""))


def facility_key(reference: Column | str) -> Column:
    """The organization id after a leading 'Organization/', NULL without that prefix."""
    reference = _col(reference)
    return F.when(
        reference.startswith(ORGANIZATION_PREFIX),
        F.substring(reference, len(ORGANIZATION_PREFIX) + 1, 1 << 30),
    )
