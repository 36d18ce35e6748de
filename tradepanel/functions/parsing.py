"""Column expressions that turn raw text cells into codes and numbers.

All of them stay JVM-side (regular expressions and casts), so they run inside
whole-stage code generation on every executor.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A code cell, once trimmed of spaces, is one or more ASCII digits.
CODE_PATTERN = r"^[0-9]+\z"

# A value cell, once trimmed, is a decimal number: optional sign, digits with an
# optional fraction (or a fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Texts a balance file uses for "no data"; anything else that is not a number is junk.
MISSING_MARKERS = ("", "NA", "NaN", "...")

# A year column ends in four digits, optionally after a one-letter prefix ("Y1992").
YEAR_COLUMN = re.compile(r"^[A-Za-z]?(\d{4})$")


def _trimmed(col: Column | str) -> Column:
    return F.trim(F.col(col) if isinstance(col, str) else col)


def is_code(col: Column | str) -> Column:
    """True when the trimmed cell is all ASCII digits and fits an integer; never NULL."""
    return F.coalesce(_trimmed(col).rlike(CODE_PATTERN) & _trimmed(col).try_cast("int").isNotNull(), F.lit(False))


def parse_code(col: Column | str) -> Column:
    """Integer code of a cell that passed :func:`is_code`, else NULL."""
    return F.when(is_code(col), _trimmed(col).try_cast("int"))


def is_value(col: Column | str) -> Column:
    """True when the trimmed cell is a decimal number; never NULL."""
    return F.coalesce(_trimmed(col).rlike(DECIMAL_PATTERN), F.lit(False))


def is_missing_marker(col: Column | str) -> Column:
    """True for a non-NULL cell that says "no data"."""
    return F.coalesce(_trimmed(col).isin(*MISSING_MARKERS), F.lit(False))


def year_columns(columns: list[str]) -> list[tuple[str, int]]:
    """(column, year) for every column named by a year, found by name, not position."""
    found = []
    for name in columns:
        match = YEAR_COLUMN.match(name)
        if match:
            found.append((name, int(match.group(1))))
    return found
