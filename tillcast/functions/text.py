"""Text cleaning, field splitting and amount coercion as Spark column expressions.

Every function here returns a ``Column`` built from built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stray characters removed anywhere in a line: the DOS end-of-file byte 0x1A and
# the replacement character U+FFFD left behind by undecodable bytes.
STRAY_CHARS = "\x1a\ufffd"
# Outer white space: the 29 code points Unicode treats as white space, including
# tab, line feed, carriage return, the separators U+001C..U+001F, U+0085 and U+00A0.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Java regular expressions used by the cleaning steps.
# A leading minus sign and the white space right after it.
LEADING_MINUS = r"(?U)^-[\s\x{1C}-\x{1F}]*"
# A plain decimal number: sign, digits with optional point, or point and digits,
# then an optional exponent. ASCII digits only.
NUMERIC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove outer white space, tabs, carriage returns, U+0085, U+00A0 and U+001C..U+001F."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_line(c) -> Column:
    """Remove stray characters, strip outer white space, then drop every double quote.

    Invalid UTF-8 byte sequences first become U+FFFD, which is then removed
    like the other stray characters.
    """
    no_stray = F.make_valid_utf8(_col(c))
    for ch in STRAY_CHARS:
        no_stray = F.replace(no_stray, F.lit(ch), F.lit(""))
    return F.replace(strip(no_stray), F.lit('"'), F.lit(""))


def split_fields(c) -> Column:
    """Split on every comma; trailing empty fields are kept."""
    return F.split(_col(c), ",", -1)


def field(parts: Column, pos: int) -> Column:
    """Field ``pos`` of a split line, outer white space removed; null when absent."""
    return strip(F.get(parts, pos))


def strip_sign(c) -> Column:
    """Strip outer white space, then drop one leading minus and the white space after it."""
    return F.regexp_replace(strip(c), LEADING_MINUS, "")


def coerce_amount(c, stripped: bool = False) -> Column:
    """Amount text to a whole number (BIGINT), truncated toward zero.

    Text that is not a plain decimal number, or whose value is not finite or
    does not fit a BIGINT, gives 0. Without an exponent the integer part is read
    from the text; with one its digits are shifted first, so nothing is rounded.
    With ``stripped`` the input is taken as already stripped (pass a column
    computed in an earlier projection, so the text is stripped once).
    """
    s = _col(c) if stripped else strip(c)
    # The cast reads the text before the point; what has no digits there is 0.
    value = F.when(s.rlike(PLAIN_NUMBER), F.substring_index(s, ".", 1).try_cast("bigint"))
    # Exponents are rare but take much code. As a function of an array's element it stays out of
    # the loop that Spark generates for whole rows, which Java compiles only up to 8,000 bytes.
    value = value.when(s.rlike(NUMERIC), F.get(F.transform(F.array(s), _shifted_amount), F.lit(0)))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def _shifted_amount(s: Column) -> Column:
    """The whole part of a number with an exponent."""
    sign = F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    with_exponent = r"^[+-]?([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)"
    before, after, shift = (F.regexp_extract(s, with_exponent, i) for i in (1, 2, 3))
    places = F.length(before) + shift.try_cast("int")
    shifted = F.when(places <= 0, F.lit("")).when(places <= 400, F.rpad(F.concat(before, after), places, F.lit("0")))
    return F.when(shifted == "", F.lit(0).cast("bigint")).otherwise(F.concat(sign, shifted).try_cast("bigint"))
