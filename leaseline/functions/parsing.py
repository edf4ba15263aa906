"""Parsing of displayed prices and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first maximal run of ASCII digits.
FIRST_DIGITS_PATTERN = r"([0-9]+)"

# A dollar sign immediately followed by an amount: digits, then any number of
# comma-separated groups of exactly three digits. The trailing class makes a
# group of four or more digits after a comma end the amount before that comma.
DOLLAR_AMOUNT_PATTERN = r"\$([0-9]+(,[0-9]{3})*)([^0-9]|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digit_run(c: Column | str) -> Column:
    """First run of digits as INT; NULL when there is none or it exceeds INT.

    ``$1,200 pw`` gives 1 and ``-50`` gives 50, the production rule.
    """
    return F.regexp_extract(_col(c), FIRST_DIGITS_PATTERN, 1).try_cast("int")


def dollar_amount(c: Column | str) -> Column:
    """First dollar amount with thousands commas, else the first digit run, as INT."""
    col = _col(c)
    amount = F.regexp_replace(F.regexp_extract(col, DOLLAR_AMOUNT_PATTERN, 1), ",", "")
    return F.when(amount != "", amount.try_cast("int")).otherwise(first_digit_run(col))


# Decimal number text, optionally signed and with an exponent, or NaN and infinity
# spelled out; surrounding whitespace is allowed. Java's number parser alone would
# also take float suffixes ('2d', '1.5f') and hexadecimal ('0x1p2').
DECIMAL_PATTERN = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"


def text_to_double(c: Column | str) -> Column:
    """Decimal text read as DOUBLE; anything else gives NULL ('NaN' gives NaN, '2d' gives NULL).

    The whole-text match is extracted (empty when the text is not decimal, and
    the empty string casts to NULL) rather than tested in a CASE, so the
    expression stays NULL-intolerant and filters on it still push
    ``IS NOT NULL`` of the raw column down to the scan.
    """
    return F.regexp_extract(_col(c), DECIMAL_PATTERN, 0).try_cast("double")


def text_to_count(c: Column | str) -> Column:
    """Decimal text read as DOUBLE, truncated toward zero to INT; non-numbers and out-of-range values give NULL."""
    return text_to_double(c).try_cast("int")
