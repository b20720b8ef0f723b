"""Lenient parsing of vendor text into typed bar values.

Vendor files write numbers and dates in many ways.  A value that is not plain decimal text
(or, for dates, ``yyyy-MM-dd`` with an optional time of day) becomes NULL instead of raising,
so one bad field never fails a job running with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from the edges of vendor text, as code points: tab, line feed, vertical
# tab, form feed, carriage return, the separator controls 0x1c-0x1f, next line (0x85), and the
# Unicode space, line and paragraph separators (space, no-break space, ogham space mark, the
# en quad to hair space range, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space).
SPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x85,
    0x20, 0xA0, 0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006,
    0x2007, 0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
SPACE_CHARS = "".join(chr(c) for c in SPACE_CODE_POINTS)

# Decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO date, optionally followed by a time of day such as " 00:00:00" or "T09:30:00.5".
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, tabs and no-break spaces included.

    ``trim`` only removes spaces; ``btrim`` with an explicit character set strips them all
    without running a regular expression per value.
    """
    return F.btrim(c, F.lit(SPACE_CHARS))


def normalize_ticker(c: Column) -> Column:
    """Ticker as published: surrounding white space removed, upper case."""
    return F.upper(strip_space(c))


# Characters decimal text may contain.
DECIMAL_CHARS = "0123456789+-.eE"


def parse_decimal(c: Column) -> Column:
    """Decimal text to DOUBLE; anything else (``NaN``, ``abc``, ``1.2.3``, ``-``) is NULL.

    Text made only of digits, signs, points and exponent marks is cast; the cast rejects any
    malformed arrangement of them, so together they accept exactly ``DECIMAL_TEXT``
    (special words such as ``NaN`` or ``Infinity`` and suffixes such as ``1.5d`` contain
    other characters).  Only text with other characters is stripped, which costs more than all the rest.
    """
    t = strip_space(c)
    stripped = F.when(F.translate(t, DECIMAL_CHARS, "") == "", t.try_cast("double"))
    return F.when(F.translate(c, DECIMAL_CHARS, "") == "", c.try_cast("double")).otherwise(stripped)


def parse_trade_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text, with an optional time of day, to DATE; else NULL."""
    t = strip_space(c)
    stripped = F.when(t.rlike(DATE_TEXT), F.substring(t, 1, 10).try_cast("date"))
    return F.when(c.rlike(DATE_TEXT), F.substring(c, 1, 10).try_cast("date")).otherwise(stripped)


def truncate_to_long(c: Column) -> Column:
    """Whole part of a DOUBLE as BIGINT, toward zero; NULL when out of range."""
    return F.when(F.abs(c) < F.lit(float(2**63)), c.cast("long"))
