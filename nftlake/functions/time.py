"""Time expressions that do not depend on the session time zone.

Block times are instants. Days and months are taken on the UTC calendar by
integer arithmetic on epoch seconds, so a job gives the same buckets on any
cluster whatever its ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# API block time, always UTC with milliseconds and a Z suffix.
BLOCK_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_block_time(c: Column | str) -> Column:
    """``2023-02-28T00:15:20.000Z`` to a timestamp; NULL when the text does not match."""
    s = _col(c)
    return F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"),
        F.try_to_timestamp(s, F.lit(BLOCK_TIME_PATTERN)),
    )


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of an instant, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def utc_month_start(c: Column | str) -> Column:
    """First instant of the instant's UTC calendar month, as a TIMESTAMP."""
    first_day = F.trunc(utc_day(c), "MM")
    return F.timestamp_seconds(F.unix_date(first_day).cast("bigint") * F.lit(86_400))


def utc_month_label(c: Column | str) -> Column:
    """``yyyy-MM`` of the instant's UTC month."""
    d = utc_day(c)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def load_time(as_of: Column | str | None = None) -> Column:
    """A load time to the whole second: ``as_of`` when given, else the query's current time."""
    base = F.current_timestamp() if as_of is None else _col(as_of)
    return F.timestamp_seconds(F.floor(F.unix_micros(base) / F.lit(1_000_000)))
