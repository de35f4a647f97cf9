"""Rounding rules for reported figures.

Stored money stays DECIMAL and is rounded half-up where a price is computed.
Reported ratios and means are doubles computed from exact sums and counts,
then rounded half to even (Spark's ``bround``), so results do not depend on
the order in which partial sums were combined beyond the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(value: Column, digits: int) -> Column:
    """Round a number half to even at ``digits`` decimals, as a double."""
    return F.bround(value.cast("double"), digits)


def share_pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """``part / whole * 100`` rounded half to even; null when ``whole`` is 0.

    The division happens before the multiplication, matching how the shares
    are defined.
    """
    return round_even(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0),
                      digits)


def mean_of(total: Column, count: Column, digits: int) -> Column:
    """Mean from an exact total and a count, rounded half to even."""
    return round_even(F.try_divide(total.cast("double"), count.cast("double")), digits)


def money_half_up(value: Column, digits: int = 2) -> Column:
    """Half-up rounding of a decimal amount, kept as DECIMAL(18, digits)."""
    return F.round(value, digits).cast(f"decimal(18,{digits})")
