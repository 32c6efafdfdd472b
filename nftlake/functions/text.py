"""Small text rules used by the parsers and the crawl bookkeeping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_only(c: Column | str) -> Column:
    """Deletes every non-ASCII character; nothing is trimmed or transliterated."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def number_or_zero(c: Column | str) -> Column:
    """A count from digit text, else 0."""
    s = _col(c).cast("string")
    return F.coalesce(F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint")), F.lit(0).cast("bigint"))
