"""Date parsing for ledger text: a strict day-first parser and an ordered list of formats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.text import strip

# Dates outside this range are treated as invalid, which keeps a mistyped year
# from inflating a calendar spine by centuries.
MIN_DATE = dt.date(1678, 1, 1)
MAX_DATE = dt.date(2261, 12, 31)


def _year_first(s: Column, month_first: bool) -> Column:
    """``d/M/yyyy``, or ``M/d/yyyy``, with the year first and dashes, as a cast reads it."""
    pair, year = F.substring_index(s, "/", 2), F.substring_index(s, "/", -1)
    if month_first:
        return F.concat(year, F.lit("-"), F.replace(pair, F.lit("/"), F.lit("-")))
    return F.concat(year, F.lit("-"), F.substring_index(pair, "/", -1), F.lit("-"), F.substring_index(pair, "/", 1))


@dataclass(frozen=True)
class DateFormat:
    """One accepted text layout: an anchored Java regex that must match the whole
    text, and the Spark datetime pattern that reads the text it matched.

    ``extract`` names the regex groups that are joined by ``joiner`` before
    parsing, which lets a format drop parts such as a trailing ``Z``. ``cast`` reads the
    text by itself instead. Casts give null for a day that doesn't exist, where the parser of
    a pattern raises and catches an error, which takes many times as long.
    """

    name: str
    regex: str
    pattern: str
    extract: tuple[int, ...] = ()
    joiner: str = " "
    has_time: bool = False
    cast: Callable[[Column], Column] | None = None

    def parse(self, s: Column) -> Column:
        """The date of ``s`` when it has this layout, else null."""
        return F.when(s.rlike(self.regex), self.parse_matched(s))

    def parse_matched(self, s: Column) -> Column:
        """The date of text already known to match :attr:`regex`."""
        text = s
        if self.cast:
            return self.cast(s)
        if self.extract:
            text = F.concat_ws(self.joiner, *[F.regexp_extract(s, self.regex, g) for g in self.extract])
        if self.has_time:
            parsed = F.to_date(F.try_to_timestamp(text, F.lit(self.pattern)))
        else:
            parsed = F.try_to_date(text, self.pattern)
        return parsed


DAY_FIRST = DateFormat("day_first", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy", cast=lambda s: _year_first(s, False).try_cast("date"))
ISO_DATE = DateFormat("iso_date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd", cast=lambda s: s.try_cast("date"))
ISO_DATETIME = DateFormat(
    "iso_datetime",
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$",
    "yyyy-MM-dd HH:mm:ss",
    extract=(1, 2),
    has_time=True,
    cast=lambda s: F.substring(s, 1, 19).try_cast("timestamp_ntz").cast("date"),
)
MONTH_FIRST = DateFormat("month_first", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy", cast=lambda s: _year_first(s, True).try_cast("date"))

# Default order for exported ledgers: ISO date, ISO date-time, then month-first.
LENIENT_FORMATS = (ISO_DATE, ISO_DATETIME, MONTH_FIRST)


RANGE_DAYS = (MAX_DATE - MIN_DATE).days


def in_range(d: Column) -> Column:
    """Null for dates outside the supported range.

    Written with a single reference to ``d``, so the parse behind it runs once.
    """
    offset = F.datediff(d, F.lit(MIN_DATE))
    return F.when(F.abs(offset * 2 - RANGE_DAYS) <= RANGE_DAYS, F.date_add(F.lit(MIN_DATE), offset))


def parse_date_strict(c, month_first: bool = False) -> Column:
    """Day/month/four-digit year and nothing else; anything else is null.

    With ``month_first`` the first number is the month and the second the day.

    The guard checks the layout and the year range on the text, so the date
    parser runs once per value and only on text that can be a valid date.
    """
    s = F.col(c) if isinstance(c, str) else c
    year = F.substring_index(s, "/", -1)
    ok = s.rlike(DAY_FIRST.regex) & year.try_cast("int").between(MIN_DATE.year, MAX_DATE.year)
    # A string-to-date cast validates the calendar (31 February gives null).
    return F.when(ok, _year_first(s, month_first).try_cast("date"))


def parse_date_lenient(c, formats=LENIENT_FORMATS, stripped: bool = False) -> Column:
    """Outer white space removed, then the first format that matches the whole text.

    With ``stripped`` the input is taken as already stripped (pass a column
    computed in an earlier projection, so the text is stripped once).
    """
    s = F.col(c) if isinstance(c, str) else c
    if not stripped:
        s = strip(s)
    return in_range(first_match(s, formats))


def first_match(s: Column, formats) -> Column:
    """The date of stripped text in the first format that matches it, of any year."""
    # The first format whose regex matches decides; a later one is not tried
    # even when the first fails to produce a real date (e.g. 2024-02-30).
    expr = None
    for fmt in reversed(formats):
        branch = fmt.parse_matched(s)
        expr = F.when(s.rlike(fmt.regex), branch) if expr is None else F.when(s.rlike(fmt.regex), branch).otherwise(expr)
    return expr
