"""Calendar helpers: date keys, weekday names and zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A trailing zone designator after a clock time: 'Z', '+03:00', '-0300' or '+03'.
_TRAILING_OFFSET = "([Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(day) -> Column:
    """Integer key year*10000 + month*100 + day; NULL stays NULL."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(day) -> Column:
    """English weekday name, capitalised and right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(_col(day), "EEEE"), 9, " ")


def iso_weekday(day) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(_col(day)) + 1).cast("int")


def month_start(day) -> Column:
    return F.trunc(_col(day), "month")


def text_to_wall_clock(text) -> Column:
    """Parse ISO-like date-time text as a zone-less timestamp.

    A trailing offset is dropped and the wall clock kept, so
    '2026-01-01T23:30:00-03:00' gives 2026-01-01 23:30:00.  Unparseable text gives NULL.
    """
    stripped = F.regexp_replace(_col(text), _TRAILING_OFFSET, "$1")
    return stripped.try_cast("timestamp_ntz")


def utc_wall_clock(ts) -> Column:
    """The UTC wall clock of an instant, as a zone-less timestamp.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    rem = micros - days * F.lit(MICROS_PER_DAY)
    day = F.date_from_unix_date(days.cast("int"))
    secs = (rem % F.lit(60_000_000)).cast("decimal(8,0)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rem / F.lit(3_600_000_000)).cast("int"),
        (F.floor(rem / F.lit(60_000_000)) % 60).cast("int"),
        secs.cast("decimal(16,6)"),
    )


def lake_time_text(ts) -> Column:
    """Render an instant as the lake does: 'YYYY-MM-DD HH:MM:SS+00:00' in UTC."""
    return F.concat(F.substring(utc_wall_clock(ts).cast("string"), 1, 19), F.lit("+00:00"))
