"""Local-time and reporting-period expressions.

All take an explicit zone. Instants are TIMESTAMP; local wall times are
TIMESTAMP_NTZ. The session zone is pinned to UTC (`adlake.session.prepare`),
so casts between the two read UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from adlake.session import ZONE

ISO6 = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SQL = "yyyy-MM-dd HH:mm:ss"
ZULU = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DAY_FIRST = "dd/MM/yyyy HH:mm:ss"
HOUR_KEY = "yyyy/MM/dd/HH"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local(ts, zone: str = ZONE) -> Column:
    """Local wall time (TIMESTAMP_NTZ) of an instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(ts).cast("timestamp_ntz"))


def instant(wall, zone: str = ZONE) -> Column:
    """Instant of a local wall time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(wall)).cast("timestamp")


def utc_wall(ts) -> Column:
    """UTC wall time of an instant, zoneless."""
    return _c(ts).cast("timestamp_ntz")


def add_units(unit: str, n, wall) -> Column:
    """Calendar arithmetic on a wall time; months clamp to the month's last day."""
    n = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add(unit, n, _c(wall))


def hour_start(wall) -> Column:
    """Wall time truncated to its hour."""
    w = _c(wall)
    return F.make_timestamp_ntz(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.lit(0), F.lit(0))


def day_start(wall) -> Column:
    """Wall time of midnight of its day."""
    return F.to_date(_c(wall)).cast("timestamp_ntz")


def shift(wall, months: int = 0, days: int = 0, hours: int = 0, minutes: int = 0, plus: bool = False) -> Column:
    """Shift by calendar units, subtracting unless `plus`; months first, clamped to month end."""
    sign = 1 if plus else -1
    w = _c(wall)
    for unit, n in (("MONTH", months), ("DAY", days), ("HOUR", hours), ("MINUTE", minutes)):
        if n:
            w = add_units(unit, sign * n, w)
    return w


def month_first(wall) -> Column:
    """First day of the month, same time of day."""
    w = _c(wall)
    return add_units("DAY", 1 - F.dayofmonth(w), w)


def month_last(wall) -> Column:
    """Last day of the month, same time of day."""
    w = _c(wall)
    return add_units("DAY", F.datediff(F.last_day(w), F.to_date(w)), w)


def off_hours(local_hour, from_hour: int = 7, to_hour: int = 22) -> Column:
    """True unless the hour lies strictly between `from_hour` and `to_hour`."""
    h = _c(local_hour)
    return ~((h > from_hour) & (h < to_hour))


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of an instant."""
    return F.unix_millis(_c(ts))


def epoch_s_toward_zero(ts) -> Column:
    """Epoch seconds of an instant, truncated toward zero."""
    return (F.unix_micros(_c(ts)) / F.lit(1_000_000)).cast("long")
