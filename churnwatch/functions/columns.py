"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space in text fields.
WHITESPACE = " \t\n\r\f\x0b"

# A plain decimal number: optional sign, digits with at most one decimal point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space."""
    return F.trim(col_(c), F.lit(WHITESPACE))


def text_form(c: str | Column) -> Column:
    """Case- and space-insensitive form of a text value."""
    return F.lower(strip_ws(c))


def finite_or_null(c: str | Column) -> Column:
    """A double with NaN and infinities turned into NULL."""
    x = col_(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def is_plain_decimal(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return strip_ws(c).rlike(PLAIN_DECIMAL)


def parse_decimal_text(c: str | Column) -> Column:
    """Parse text such as ``' 1583.51 '``; anything that is not a plain decimal
    number (blank, ``NA``, ``#VALUE!``, ``8,582.18``, long garbage) is NULL.
    Never fails on bad text."""
    trimmed = strip_ws(c)
    parsed = F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))
    return finite_or_null(parsed)


def to_numeric(c: str, raw_type: str) -> Column:
    """Convert a raw numeric feature to a finite double or NULL."""
    if raw_type == "string":
        return parse_decimal_text(c)
    return finite_or_null(F.col(c))


def binary_label(c: str | Column, positive: str = "yes", negative: str = "no") -> Column:
    """1 for the positive answer, 0 for the negative one (case and surrounding
    spaces ignored), NULL for anything else."""
    form = text_form(c)
    return (F.when(form == positive, F.lit(1))
            .when(form == negative, F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def recode_flag(c: str | Column, yes: str = "Yes", no: str = "No") -> Column:
    """A 0/1 flag as text: exactly 1 is ``Yes``; 0, other numbers and NULL are ``No``."""
    return F.when(col_(c) == 1, F.lit(yes)).otherwise(F.lit(no))


def month_start(batch_id: str | Column) -> Column:
    """First day of a ``YYYY-MM`` batch month as a date."""
    return F.to_date(F.concat(col_(batch_id), F.lit("-01")), "yyyy-MM-dd")


def month_index(batch_id: str | Column) -> Column:
    """Months since year 0 of a ``YYYY-MM`` batch id, for month arithmetic."""
    b = col_(batch_id)
    return F.substring(b, 1, 4).cast("int") * 12 + F.substring(b, 6, 2).cast("int")
