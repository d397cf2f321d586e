"""Column expressions for reading the text cells of raw reports.

Every function maps Columns to a Column and stays a native Spark expression, so whole-stage code
generation covers it and nothing runs in Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain number: optional sign, digits, then optionally a point and more digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A whole number of digits.
WHOLE_NUMBER = r"^[0-9]+$"
# Day-month-year with one- or two-digit day and month and a four-digit year.
DAY_MONTH_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
# An ISO date at the start of a text, as written by the purchasing systems.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

AMOUNT = DecimalType(18, 3)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def plain_decimal(col: Column | str, dtype: DecimalType = AMOUNT) -> Column:
    """The text as a decimal when it is a plain number, else null (``1.250.000``, ``12,5``)."""
    c = _c(col)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(dtype))


def plain_double(col: Column | str) -> Column:
    """The text as a double when it is a plain number, else null."""
    c = _c(col)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def whole_long(col: Column | str) -> Column:
    """The text as a long when it is made of digits only, else null."""
    c = _c(col)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("long"))


def day_month_year(col: Column | str) -> Column:
    """A ``d-M-yyyy`` text as a date; anything that is not a real calendar date gives null."""
    c = _c(col)
    return F.when(c.rlike(DAY_MONTH_YEAR), F.to_date(F.try_to_timestamp(c, F.lit("d-M-yyyy"))))


def iso_midnight(date_col: Column) -> Column:
    """A date written as midnight UTC, ``yyyy-MM-ddT00:00:00Z``."""
    return F.date_format(date_col, "yyyy-MM-dd'T00:00:00Z'")


def iso_date_prefix(col: Column | str) -> Column:
    """The first 10 characters of a text as a date when they form a valid ``yyyy-MM-dd``."""
    head = F.substring(_c(col), 1, 10)
    return F.when(head.rlike(ISO_DATE_PREFIX), F.to_date(F.try_to_timestamp(head, F.lit("yyyy-MM-dd"))))


def first_filled(*cols: Column | str) -> Column:
    """The first value that is neither null nor empty text, else empty text."""
    return F.coalesce(*[F.nullif(_c(c), F.lit("")) for c in cols], F.lit(""))


def prefixed(prefix: str, col: Column | str) -> Column:
    """``prefix`` followed by the value; null stays null."""
    return F.concat(F.lit(prefix), _c(col))


def code_map(col: Column | str, codes: dict[str, str | None]) -> Column:
    """Exact-match recode through a literal map; unlisted values and null give null."""
    pairs = []
    for source, target in codes.items():
        pairs += [F.lit(source), F.lit(target).cast("string")]
    return F.try_element_at(F.create_map(*pairs), _c(col))


def yes_no(col: Column | str, yes: str = "Ja", no: str = "Nee") -> Column:
    """A three-valued boolean: exactly ``yes`` is true, exactly ``no`` false, anything else null."""
    c = _c(col)
    return F.when(c == yes, F.lit(True)).when(c == no, F.lit(False))


def yes_to_code(col: Column | str, code: str, yes: str = "Ja") -> Column:
    """``code`` when the value is exactly ``yes``, else null."""
    return F.when(_c(col) == yes, F.lit(code))


def equals_flag(col: Column | str, label: str) -> Column:
    """True when the value equals ``label`` exactly, otherwise null (never false)."""
    return F.when(_c(col) == label, F.lit(True))


def when_equals(col: Column | str, expected: str, value: Column | str, otherwise: str = "") -> Column:
    """``value`` when ``col`` equals ``expected`` exactly, else ``otherwise`` (null included)."""
    value_col = _c(value)
    return F.when(_c(col) == expected, value_col).otherwise(F.lit(otherwise))


def space_split(col: Column | str) -> Column:
    """Split a cell at runs of white space, ignoring leading and trailing space; empty array for
    null, empty or blank cells."""
    trimmed = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+"))
