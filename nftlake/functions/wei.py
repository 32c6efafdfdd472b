"""Exact wei arithmetic.

Amounts arrive as text. They are read into ``decimal(38,0)`` so sums and
differences stay exact; ether figures are doubles for display only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETHER = 10**18

# The address that appears as the sender of a mint.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_wei(c: Column | str) -> Column:
    """Amount text to ``decimal(38,0)``.

    Surrounding spaces are ignored; a sign, a fraction and an exponent are
    accepted and the value is rounded half away from zero. Anything that is
    not a number, or needs more than 38 digits, becomes NULL instead of
    failing the job (ANSI casts would throw).
    """
    return F.trim(_col(c)).try_cast("decimal(38,0)")


def whole_price(c: Column | str) -> Column:
    """A marketplace price: only plain digit text (at most 38 digits) is a price."""
    s = _col(c)
    return F.when(s.rlike("^[0-9]{1,38}$"), s.try_cast("decimal(38,0)"))


def wei_to_ether(c: Column | str) -> Column:
    """Wei to ether as a double, for display; the exact value stays in wei."""
    return _col(c).cast("double") / F.lit(float(WEI_PER_ETHER))


def wei_difference(later: Column | str, earlier: Column | str) -> Column:
    """Signed exact difference ``later - earlier``; NULL if either is NULL or on overflow."""
    return F.try_subtract(_col(later), _col(earlier)).cast("decimal(38,0)")


def total_or_zero(wei: Column) -> Column:
    """Aggregate: the exact sum, 0 if there are no values, NULL if it exceeds 38 digits."""
    return F.when(F.count(wei) == 0, F.lit(0).cast("decimal(38,0)")).otherwise(F.try_sum(wei).try_cast("decimal(38,0)"))
