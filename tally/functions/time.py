"""Time keys computed on ``timestamp_ntz`` values that hold UTC.

They never pass through the session time zone, so a job gives the same days,
months and orderings whatever zone the cluster runs in.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime holding UTC.

    Goes through text, so neither the Python process's nor the session's time
    zone touches the value.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """The current time as a ``timestamp_ntz`` holding UTC."""
    return F.convert_timezone(None, F.lit("UTC"), F.current_timestamp())


def epoch_second(c: Column) -> Column:
    """Whole UTC seconds since 1970 (floored): the posting time cut to the second."""
    micros = _micros(c)
    return F.floor(micros / F.lit(1_000_000))


def cut_to_second(c: Column) -> Column:
    """The same time without its fraction of a second."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c))


def hour_bucket(c: Column) -> Column:
    """Hour number of a time, the unit a busy account's ordered scans are split into."""
    micros = _micros(c)
    return F.floor(micros / F.lit(3_600_000_000))


def utc_day(c: Column) -> Column:
    return F.to_date(c)


def year_month(c: Column) -> Column:
    """'yyyy-MM' of a time."""
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def _millis(c: Column) -> Column:
    return F.floor(F.pmod(_micros(c), F.lit(1_000_000)) / F.lit(1000)).cast("int")


def iso_utc_millis(c: Column) -> Column:
    """ISO-8601 text with milliseconds and a 'Z', as account documents store times.

    Built from the value's own fields: ``date_format`` would pass a
    ``timestamp_ntz`` through the session time zone and shift wall-clock
    times that fall in a daylight-saving gap there.
    """
    return F.when(c.isNotNull(), F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%03dZ", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.second(c), _millis(c)))


def display_time(c: Column) -> Column:
    """'dd/MM/yyyy, HH:mm:ss' of a wall-clock time, independent of the session time zone."""
    return F.when(c.isNotNull(), F.format_string(
        "%02d/%02d/%04d, %02d:%02d:%02d", F.dayofmonth(c), F.month(c), F.year(c), F.hour(c), F.minute(c),
        F.second(c)))
