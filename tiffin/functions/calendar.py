"""Calendar expressions: English names, month keys, day slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The four day slots an order is filed under, in day order.
TIME_SLOTS = ["Morning", "Afternoon", "Evening", "Night"]


def month_name(date: Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(date, "MMMM")


def weekday_name(date: Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(date, "EEEE")


def month_year(date: Column) -> Column:
    """Month key 'yyyy-MM'."""
    return F.date_format(date, "yyyy-MM")


def is_weekend(date: Column) -> Column:
    # weekday(): Monday = 0 .. Sunday = 6.
    return F.weekday(date) >= 5


def slot_of_hour(hour: Column, null_slot: str | None = "Evening") -> Column:
    """Day slot of an integer hour: 5-10 Morning, 11-15 Afternoon, 16-20 Evening,
    any other integer Night; a null hour gives ``null_slot``."""
    return (F.when(hour.isNull(), F.lit(null_slot))
            .when((hour >= 5) & (hour < 11), F.lit("Morning"))
            .when((hour >= 11) & (hour < 16), F.lit("Afternoon"))
            .when((hour >= 16) & (hour < 21), F.lit("Evening"))
            .otherwise(F.lit("Night")))


def slot_of_clock_text(text: Column) -> Column:
    """Day slot of a clock text such as '19:15' or '7:05:00'.

    The hour is the text before the first ':' read as an integer, spaces
    ignored. Out-of-range hours fall in the Night slot; empty, null or
    unreadable text gives Evening.
    """
    return slot_of_hour(int_or_null(F.regexp_replace(F.substring_index(text, ":", 1), " ", "")),
                        "Evening")


# Stands in for a whole number too large for an INT: like any out-of-range
# hour it falls in the Night slot.
_HUGE_HOUR = 99


def int_or_null(text: Column) -> Column:
    """A whole-number text ('7', '+7', '-7') as an INT, anything else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"),
                  F.coalesce(text.try_cast("int"), F.lit(_HUGE_HOUR)))
