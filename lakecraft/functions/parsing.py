"""Parsing of text fields that arrive as free-form strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with 1- or 2-digit month and day and a 4-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An ISO date, optionally followed by 'T' or a space and a time of day.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optional sign followed by digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Leading or trailing white space (Unicode aware).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (tabs, newlines too)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def trim_blanks(c: Column) -> Column:
    """Remove surrounding U+0020 spaces only; tabs and newlines stay."""
    return F.trim(c)


def parse_mdy_date(c: Column) -> Column:
    """Month/day/year text to a date; anything else, or an impossible date, is NULL."""
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_date_prefix(c: Column) -> Column:
    """The date of text that starts with a valid yyyy-MM-dd date, else NULL."""
    return F.when(c.rlike(ISO_DATE_PREFIX),
                  F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def parse_decimal(c: Column) -> Column:
    """Decimal text (surrounding white space ignored) to double; NULL if not a number."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def parse_integer(c: Column) -> Column:
    """Integer text (surrounding white space ignored) to bigint; NULL otherwise."""
    s = strip_space(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
