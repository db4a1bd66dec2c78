"""Key expressions: strict integer parsing, remainder keys, magnitudes."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import col


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent.

    Built from the Unicode database rather than written out, since there are
    several hundred such characters.
    """
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if "0" <= ch <= "9":
            continue
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_table()

# An optional sign followed by one or more decimal digits, nothing else.
STRICT_INT_PATTERN = r"^[+-]?\p{Nd}+\z"


def ascii_digits(text: str | Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit."""
    return F.translate(col(text), UNICODE_DIGITS, ASCII_DIGITS)


def strict_int(text: str | Column) -> Column:
    """Parse text as a 32-bit integer the way ``Integer.parseInt`` accepts it.

    Accepts an optional ``+`` or ``-`` and one or more decimal digits in any
    script, with leading zeros; rejects spaces, points, exponents, empty text
    and values outside the INT range. Returns null when the text is rejected.
    """
    t = col(text)
    normalised = ascii_digits(t)
    shaped = t.rlike(STRICT_INT_PATTERN) & normalised.rlike(r"^[+-]?[0-9]+\z")
    # Leading zeros can make the digit string arbitrarily long; strip them
    # before the range check so the cast sees at most 10 digits.
    sign = F.regexp_extract(normalised, r"^([+-]?)", 1)
    digits = F.regexp_replace(F.regexp_replace(normalised, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    as_long = F.when(F.length(digits) <= 10, F.concat(sign, digits).try_cast("bigint"))
    in_range = as_long.between(-2147483648, 2147483647)
    return F.when(shaped & in_range, as_long.cast("int"))


def java_mod(value: str | Column, divisor: int = 10) -> Column:
    """Remainder with the sign of the dividend (``-13 % 10 = -3``), as in Java."""
    return col(value) % F.lit(divisor)


def magnitude(value: str | Column) -> Column:
    """Number of decimal digits of ``abs(value)`` minus one; null for zero."""
    v = col(value)
    digits = F.length(F.abs(v.cast("decimal(20,0)")).cast("string"))
    return F.when(v != 0, (digits - 1).cast("int"))
