"""Time helpers that do not depend on the session time zone.

Buckets are computed on microseconds since the epoch, so a minute, an hour
or a day is always the UTC one, whatever ``spark.sql.session.timeZone`` the
caller's session uses, and the expressions stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_MINUTE_US = 60_000_000
_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def to_utc_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an as-of moment; naive values and strings without an offset are UTC."""
    if isinstance(value, dt.datetime):
        moment = value
    elif isinstance(value, dt.date):
        moment = dt.datetime(value.year, value.month, value.day)
    else:
        moment = dt.datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    return moment.astimezone(UTC)


def ts_literal(moment: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime (an instant, independent of the session zone)."""
    micros = int((moment - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def trailing_window(time: Column, as_of: dt.datetime, lookback: dt.timedelta) -> Column:
    """as_of - lookback <= time <= as_of; a NULL time is out. Both bounds reach the Parquet scan."""
    return (time >= ts_literal(as_of - lookback)) & (time <= ts_literal(as_of))


def _floor_to(time: Column, unit_us: int) -> Column:
    us = F.unix_micros(time)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def minute_of(time: Column) -> Column:
    """The UTC minute of a timestamp."""
    return _floor_to(time, _MINUTE_US)


def hour_of(time: Column) -> Column:
    """The UTC hour of a timestamp."""
    return _floor_to(time, _HOUR_US)


def utc_date_of(time: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(_DAY_US)).cast("int"))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT (via DECIMAL; a DOUBLE would lose nanoseconds)."""
    return F.floor(value.cast("decimal(20,0)") / F.lit(divisor)).cast("long")


def nanos_to_timestamp(nanos: Column) -> Column:
    """Nanoseconds since the epoch -> microsecond timestamp (time_unix_nano div 1000)."""
    return F.timestamp_micros(floor_div(nanos, 1000))


class Moment:
    """The report moment of an analysis: a fixed instant, or the query's own clock.

    With a fixed ``as_of`` windows are closed on both sides, so history can
    be replayed. With ``as_of=None`` the moment is ``current_timestamp()``
    and windows have no upper bound, so points stamped slightly in the future
    (clock skew) still count, as a live dashboard would show them.
    """

    def __init__(self, as_of=None):
        self.fixed = to_utc_datetime(as_of) if as_of is not None else None

    def now(self) -> Column:
        return ts_literal(self.fixed) if self.fixed is not None else F.current_timestamp()

    def minus(self, delta: dt.timedelta) -> Column:
        if self.fixed is not None:
            return ts_literal(self.fixed - delta)
        return F.timestamp_micros(F.unix_micros(F.current_timestamp()) - F.lit(delta // dt.timedelta(microseconds=1)))

    def today(self) -> Column:
        """The UTC date of the moment."""
        return F.lit(self.fixed.date()) if self.fixed is not None else utc_date_of(F.current_timestamp())

    def not_after(self, time: Column) -> Column:
        """time <= the moment when it is fixed; always true (but NULL time is out) otherwise."""
        return time <= self.now() if self.fixed is not None else time.isNotNull()

    def window(self, time: Column, lookback: dt.timedelta) -> Column:
        """moment - lookback <= time (<= moment when fixed); a NULL time is out."""
        return (time >= self.minus(lookback)) & self.not_after(time)
