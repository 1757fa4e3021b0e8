"""Zone-less date-times as the request topic carries them.

Client times are text of the exact form ``yyyy-MM-ddTHH:mm:ss`` with no
zone. They are parsed once at the source into TIMESTAMP_NTZ, which no
session time zone can shift, and printed back in the same form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed time of the latest-request fold: no request is later than nothing.
SEED_TEXT = "1970-01-01T00:00:00"

# Exactly four-digit year, two-digit fields, a 'T', no fraction, zone or spaces.
STRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def seed() -> Column:
    return F.lit(SEED_TEXT).cast("timestamp_ntz")


def local_datetime(text: str) -> Column:
    """A literal zone-less time from ``yyyy-MM-ddTHH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")


def strict_local_datetime(text: Column) -> Column:
    """Parse strict ``yyyy-MM-ddTHH:mm:ss`` text; null when the shape or the calendar time is wrong.

    The shape check runs first so that lenient forms Spark would accept
    (a space separator, fractions, a zone suffix) are refused; ``try_cast``
    then refuses impossible times such as 30 February or hour 24.
    """
    return F.when(text.rlike(STRICT_PATTERN), text.try_cast("timestamp_ntz"))


def iso_text(ts: Column) -> Column:
    """Print a TIMESTAMP_NTZ as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))


def ntz_epoch_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01T00:00:00 to a zone-less time (whole seconds), read as UTC.

    Built from the value's date and clock fields, which no session time zone
    touches; ``timestamp_diff`` on zone-less values shifts times that fall in
    a daylight-saving gap of the session zone.
    """
    days = F.unix_date(F.to_date(ntz)).cast("long")
    seconds = (F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)).cast("long")
    return days * F.lit(86_400_000_000) + seconds * F.lit(1_000_000)


def ntz_from_epoch_micros(us: Column) -> Column:
    """The zone-less time that many microseconds after 1970-01-01T00:00:00 (interval arithmetic, no zone)."""
    return seed() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (us / F.lit(1_000_000)).cast("decimal(18,6)"))


def lag_seconds(ts: Column, ntz: Column) -> Column:
    """Seconds (with fractions) from a zone-less time read as UTC to the instant ``ts``."""
    return (F.unix_micros(ts) - ntz_epoch_micros(ntz)) / F.lit(1_000_000.0)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
