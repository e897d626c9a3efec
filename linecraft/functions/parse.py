"""Column expressions that read typed values out of text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a value: spaces and tabs only.
PADDING = " \t"

# An integer line: an optional sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A record line: year-month-day (4, 1-2 and 1-2 ASCII digits), a run of
# spaces or tabs, and a code of ASCII letters.
RECORD_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ \t]+([A-Za-z]+)\z"


def trim_padding(line: Column) -> Column:
    """``line`` without spaces and tabs at either end."""
    return F.trim(line, F.lit(PADDING))


def is_blank(line: Column) -> Column:
    """True when nothing but spaces and tabs is left (null counts as blank)."""
    return F.coalesce(trim_padding(line) == F.lit(""), F.lit(True))


def integer_value(line: Column) -> Column:
    """The signed 64-bit integer written on ``line``, or null.

    Leading zeros and a '+' sign are allowed; decimals, exponents, grouping
    commas, hex, non-ASCII digits and values outside the 64-bit range give
    null.
    """
    t = trim_padding(line)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def record_fields(line: Column) -> Column:
    """Struct (day DATE, code STRING) of a valid record line, or null.

    The day must be a real Gregorian date; zero padding of month and day is
    allowed, so '2013-04-05' and '2013-4-5' read as the same day.
    """
    t = trim_padding(line)
    year = F.regexp_extract(t, RECORD_PATTERN, 1)
    month = F.regexp_extract(t, RECORD_PATTERN, 2)
    day = F.regexp_extract(t, RECORD_PATTERN, 3)
    code = F.regexp_extract(t, RECORD_PATTERN, 4)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    parsed = F.when(t.rlike(RECORD_PATTERN) & (year != F.lit("0000")),
                    F.try_to_date(iso, "yyyy-MM-dd"))
    return F.when(parsed.isNotNull(),
                  F.struct(parsed.alias("day"), code.alias("code")))


def first_digit_run(text: Column) -> Column:
    """The first maximal run of ASCII digits in ``text`` as a 64-bit integer.

    Null when the text is null, holds no ASCII digit or the run overflows.
    """
    run = F.regexp_extract(text, r"[0-9]+", 0)
    return F.when(run != F.lit(""), run.try_cast("bigint"))
