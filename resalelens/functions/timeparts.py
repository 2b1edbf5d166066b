"""UTC calendar parts of a timestamp, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / _DAY_MICROS).cast("int"))


def utc_hour(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / _HOUR_MICROS) * _HOUR_MICROS)


def utc_month(ts) -> Column:
    """The first day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later, earlier) -> Column:
    """(later - earlier) in hours, exact to the microsecond, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(_HOUR_MICROS))
