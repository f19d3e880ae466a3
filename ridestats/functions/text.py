"""Validation and conversion of the text columns that landed files carry.

Trip times arrive as ``month/day/year hour:minute:second`` text and weather
dates as ``year-month-day`` text, both with optional zero padding. A text is
valid only when the whole of it has that form and names a real calendar day.
Digits are ASCII, but times may hold other decimal digits, such as full-width
ones, wherever any digit from 0 to 9 can stand; they count by their value.

Each check is a regular-expression match: the calendar itself (month
lengths, and 29 February only in leap years) is part of the pattern, so no
number is parsed and no timestamp is built to decide validity, and no time
zone can shift a value. The ISO day of a valid text is rewritten from the
text with plain string functions. Everything is a built-in Spark
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months by length, each written with one or two digits.
_MONTHS_31 = r"(?:0?[13578]|1[02])"
_MONTHS_30 = r"(?:0?[469]|11)"
_FEBRUARY = r"(?:0?2)"
# Days with one or two digits, or a space and one digit.
_DAYS_31 = r"(?:3[01]|[12][0-9]|0?[1-9]| [1-9])"
_DAYS_30 = r"(?:30|[12][0-9]|0?[1-9]| [1-9])"
_DAYS_28 = r"(?:2[0-8]|1[0-9]|0?[1-9]| [1-9])"
# Four-digit years from 0001; leap years are those divisible by 4 but not by
# 100, and those divisible by 400.
_YEAR = r"(?!0000)[0-9]{4}"
_LEAP_YEAR = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:0[48]|[2468][048]|[13579][26])00)"
# White space as Unicode defines it, the same 29 characters Python's string
# methods and regular expressions treat as white space: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, Ogham space mark, the spaces U+2000 to
# U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
# Hours 0-23, minutes and seconds 0-59, one or two digits.
_CLOCK = r"(?:2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]"

_MONTH_DAY_YEAR = (
    rf"(?:{_MONTHS_31}/{_DAYS_31}/{_YEAR}"
    rf"|{_MONTHS_30}/{_DAYS_30}/{_YEAR}"
    rf"|{_FEBRUARY}/{_DAYS_28}/{_YEAR}"
    rf"|{_FEBRUARY}/29/{_LEAP_YEAR})"
)
_YEAR_MONTH_DAY = (
    rf"(?:{_YEAR}-{_MONTHS_31}-{_DAYS_31}"
    rf"|{_YEAR}-{_MONTHS_30}-{_DAYS_30}"
    rf"|{_YEAR}-{_FEBRUARY}-{_DAYS_28}"
    rf"|{_LEAP_YEAR}-{_FEBRUARY}-29)"
)

# A real time: month/day/year, one or more white-space characters, h:m:s.
TRIP_TIME_PATTERN = rf"\A{_MONTH_DAY_YEAR}{WHITE_SPACE}+{_CLOCK}\z"

# The form of such a time if other decimal digits stand where any digit can.
_ANY_DIGITS_TIME_PATTERN = (
    r"\A(?:1[0-2]|0?[1-9])/(?:3[01]|[12]\p{Nd}|0?[1-9]| [1-9])/\p{Nd}{4}"
    rf"{WHITE_SPACE}+(?:2[0-3]|[01]?\p{{Nd}}):[0-5]?\p{{Nd}}:[0-5]?\p{{Nd}}\z"
)
# All other decimal digits, and the ASCII digits of the same values.
_OTHER_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
_THEIR_VALUES = "".join(str(unicodedata.decimal(c)) for c in _OTHER_DIGITS)

# A real date: year-month-day.
WEATHER_DATE_PATTERN = rf"\A{_YEAR_MONTH_DAY}\z"

# An optional sign, digits with an optional point and fraction or a point and
# fraction alone, an optional exponent; white space allowed at both ends.
# Group 1 is the number without the surrounding white space.
NUMBER_PATTERN = rf"\A{WHITE_SPACE}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WHITE_SPACE}*\z"



def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso(year: Column, month: Column, day: Column) -> Column:
    """yyyy-MM-dd from the field texts of a valid date (one or two digit month and day)."""
    return F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(F.ltrim(day), 2, "0"))


def _field(text: Column, sep: str, position: int) -> Column:
    """The ``position``-th (1-based) field of ``text`` split at ``sep``, without regex."""
    return F.substring_index(F.substring_index(text, sep, position), sep, -1)


def _beyond_ascii(text: Column) -> Column:
    return F.octet_length(text) > F.length(text)


def _ascii_digits(text: Column) -> Column:
    """The text with ASCII digits in place of other decimal digits."""
    return F.when(_beyond_ascii(text), F.translate(text, _OTHER_DIGITS, _THEIR_VALUES)).otherwise(text)


def is_trip_time(c: Column | str) -> Column:
    """True when a trip time text is a real ``M/D/Y h:m:s`` time; false for null."""
    text = _as_col(c)
    other = _beyond_ascii(text) & text.rlike(_ANY_DIGITS_TIME_PATTERN) & _ascii_digits(text).rlike(TRIP_TIME_PATTERN)
    return F.coalesce(text.rlike(TRIP_TIME_PATTERN) | other, F.lit(False))


def start_day_of_valid(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` day of a trip time text already known to be valid.

    Use after filtering with ``is_trip_time``; the check is not repeated. The
    fields are cut at the slashes with plain string functions.
    """
    text = _ascii_digits(_as_col(c))
    return _iso(F.substring(_field(text, "/", 3), 1, 4), _field(text, "/", 1), _field(text, "/", 2))


def start_hour_of_valid(c: Column | str) -> Column:
    """Hour of day (0-23) of a trip time text already known to be valid."""
    return F.regexp_extract(_ascii_digits(_as_col(c)), rf"{WHITE_SPACE}([0-9]{{1,2}}):[0-9]{{1,2}}:[0-9]{{1,2}}\z", 1).cast("int")


def seconds_of_valid(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a trip time text already known to be valid.

    The text is read as written, with no time zone: date fields are cut at the
    slashes, the clock is the last ``h:m:s`` group, and the count is day
    number times 86,400 plus the clock, so no daylight-saving gap can shift it.
    """
    text = _ascii_digits(_as_col(c))
    clock = F.regexp_extract(text, r"([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})\z", 1)
    day = F.make_date(
        F.substring(_field(text, "/", 3), 1, 4).try_cast("int"),
        _field(text, "/", 1).try_cast("int"),
        F.ltrim(_field(text, "/", 2)).try_cast("int"),
    )
    return (
        F.unix_date(day).cast("bigint") * 86400
        + F.substring_index(clock, ":", 1).try_cast("int") * 3600
        + _field(clock, ":", 2).try_cast("int") * 60
        + F.substring_index(clock, ":", -1).try_cast("int")
    )


def iso_day(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` day of a valid trip time text, as written; null otherwise."""
    return F.when(is_trip_time(c), start_day_of_valid(c))


def is_weather_date(c: Column | str) -> Column:
    """True when a weather date text is a real ``Y-M-D`` date; false for null."""
    return F.coalesce(_as_col(c).rlike(WEATHER_DATE_PATTERN), F.lit(False))


def weather_day(c: Column | str) -> Column:
    """The ISO day a valid weather date text denotes ('2016-5-4' gives '2016-05-04')."""
    text = _as_col(c)
    return F.when(
        is_weather_date(text), _iso(_field(text, "-", 1), _field(text, "-", 2), _field(text, "-", 3))
    )


def numeric(c: Column | str) -> Column:
    """Numeric text read as a double; null for null or text that is not a number."""
    return F.regexp_extract(_as_col(c), NUMBER_PATTERN, 1).try_cast("double")
