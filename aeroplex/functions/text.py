"""Text predicates and conversions shared by filters, ingest and reports.

All of them are built-in column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: an optional minus sign and at least one digit, nothing else.
# Java's "$" would also accept a trailing line break, hence "\z".
INTEGER_TEXT = r"^-?[0-9]+\z"
# Decimal text: an optional sign, digits and an optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_INTEGER_RE = re.compile(r"-?[0-9]+")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column) -> Column:
    """True when the value is integer text; null input gives null."""
    return col_of(c).rlike(INTEGER_TEXT)


def saturated_long(c: str | Column) -> Column:
    """Integer text as bigint; numbers beyond the bigint range clamp to its ends."""
    c = col_of(c)
    big = F.when(c.startswith("-"), F.lit(-(2 ** 63)).cast("bigint")).otherwise(F.lit(2 ** 63 - 1).cast("bigint"))
    return F.coalesce(c.try_cast("bigint"), big)


def integer_text_exceeds(c: str | Column, bound: int) -> Column:
    """Whether integer text is greater than a bound; exact for numbers of any length."""
    c = col_of(c)
    negative = c.startswith("-")
    if -(2 ** 63) <= bound < 2 ** 63:
        # What no bigint can hold lies beyond the bound on its own side.
        return F.coalesce(c.try_cast("bigint") > F.lit(bound).cast("bigint"), ~negative)
    digits, limit = F.regexp_replace(c, "^-?0*", ""), str(abs(bound))
    longer = (F.length(digits) > len(limit)) | ((F.length(digits) == len(limit)) & (digits > limit))
    shorter = (F.length(digits) < len(limit)) | ((F.length(digits) == len(limit)) & (digits < limit))
    return ~negative & longer if bound > 0 else ~negative | shorter


def python_is_integer_text(value: str | None) -> bool:
    """Driver-side twin of :func:`is_integer_text` for job parameters."""
    return value is not None and _INTEGER_RE.fullmatch(value) is not None
