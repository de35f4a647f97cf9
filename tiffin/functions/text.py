"""Parsers for the free-text fields of the listing scrape and the order log.

Each parser is a column expression with a fixed fallback, so a dirty value
never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing defaults used when a field cannot be read.
DEFAULT_RATING = 4.2
DEFAULT_RATING_COUNT = 500
DEFAULT_K_RATING_COUNT = 1000
DEFAULT_COST = 350


def parse_rating(text: Column, default: float = DEFAULT_RATING) -> Column:
    """A rating such as '4.1' or '4' when positive, else ``default``.

    Accepted: ASCII digits with at most one '.' and at least one digit.
    '--', 'NEW', '0', ' 4.1' (leading space) and null give the default.
    """
    readable = text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    value = F.when(readable, text.try_cast("double"))
    return F.when(value > 0, value).otherwise(F.lit(default))


def parse_rating_count(text: Column) -> Column:
    """A rating count such as '1K+ ratings', '1,200 ratings' or '50+ ratings'.

    '+', ',' and ' ratings' are removed and the rest trimmed. A 'K' means
    thousands: the number without its K's times 1000, truncated, or 1000 when
    no number remains. Otherwise the whole number, or 500 when there is none.
    """
    cleaned = F.trim(F.replace(F.replace(F.replace(text, F.lit("+"), F.lit("")),
                                         F.lit(","), F.lit("")),
                               F.lit(" ratings"), F.lit("")))
    thousands = F.trim(F.replace(cleaned, F.lit("K"), F.lit(""))).try_cast("decimal(28,12)")
    # A count that does not fit the INT column counts as unreadable.
    k_value = F.coalesce((thousands * 1000).try_cast("int"),
                         F.lit(DEFAULT_K_RATING_COUNT))
    plain = F.when(cleaned.rlike(r"^-?[0-9]+\z"), cleaned.try_cast("int"))
    return (F.when(cleaned.contains("K"), k_value)
            .otherwise(F.coalesce(plain, F.lit(DEFAULT_RATING_COUNT))))


def parse_cost(text: Column, default: int = DEFAULT_COST) -> Column:
    """Cost for two when the text is all ASCII digits ('300') and fits an INT,
    else ``default``."""
    return F.coalesce(F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int")), F.lit(default))


def first_of_list(text: Column, sep: str = ",") -> Column:
    """Text before the first separator, untrimmed; null stays null."""
    return F.substring_index(text, sep, 1)


def is_veg_text(flag: Column) -> Column:
    """True when a raw veg flag lower-cases to exactly 'veg'; null counts as false."""
    return F.coalesce(F.lower(flag) == F.lit("veg"), F.lit(False))


def capitalize_words(text: Column) -> Column:
    """Upper-case the first letter of every space-separated word of a lower-case text."""
    return F.initcap(text)
