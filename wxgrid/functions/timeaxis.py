"""Wall-clock time arithmetic on TIMESTAMP_NTZ columns.

Observation times carry no time zone. Spark's ``date_trunc`` and ``timestampdiff`` go through the
session zone, which moves hours around daylight-saving changes, so every job works on integer
indexes instead: hours, minutes or seconds since 1970-01-01 00:00 on the wall clock. The indexes
are computed from the calendar date and the clock fields and converted back with
``timestamp_add`` from an NTZ epoch; both directions are independent of the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxgrid.schema import DATE_PATTERN


def epoch() -> Column:
    """1970-01-01 00:00 as a TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_index(ts) -> Column:
    """Days since 1970-01-01 of the timestamp's calendar date."""
    return F.unix_date(F.to_date(_col(ts))).cast("long")


def hour_index(ts) -> Column:
    """Whole hours since the epoch: the timestamp truncated to its clock hour."""
    ts = _col(ts)
    return day_index(ts) * 24 + F.hour(ts)


def minute_index(ts) -> Column:
    """Whole minutes since the epoch (seconds dropped)."""
    ts = _col(ts)
    return hour_index(ts) * 60 + F.minute(ts)


def second_index(ts) -> Column:
    """Whole seconds since the epoch."""
    ts = _col(ts)
    return minute_index(ts) * 60 + F.second(ts)


def time_of_day(ts) -> Column:
    """Seconds since midnight, the key of a time-of-day slot."""
    ts = _col(ts)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def from_hours(h) -> Column:
    return F.timestamp_add("HOUR", _col(h), epoch())


def from_minutes(m) -> Column:
    return F.timestamp_add("MINUTE", _col(m), epoch())


def from_seconds(s) -> Column:
    return F.timestamp_add("SECOND", _col(s), epoch())


def from_days(d) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), _col(d).cast("int"))


def midnight(d) -> Column:
    """Midnight of a date as a TIMESTAMP_NTZ."""
    return _col(d).cast("timestamp_ntz")


def parse_observation_time(text) -> Column:
    """The trimmed DATE text as wall-clock time; null unless it is a valid yyyy-MM-ddTHH:mm:ss."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("timestamp_ntz"))


def nearest_hour_index(ts) -> Column:
    """Hour index of the nearest clock hour; an exact half hour goes to the even hour count."""
    return F.rint(second_index(ts) / F.lit(3600.0)).cast("long")


def in_bitmap(bitmap: str, bit: str) -> Column:
    """Whether a bit is set in a bitmap made by bitmap_construct_agg; null without a bitmap."""
    byte = F.conv(F.hex(F.expr(f"substring(`{bitmap}`, cast(`{bit}` div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return F.getbit(byte, (F.col(bit) % 8).cast("int")) == 1
