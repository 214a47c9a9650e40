"""Column expressions for cleaning raw match text.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import as_column

# Leading optional white space, optional sign, digits.
INT_PREFIX_PATTERN = r"^\s*([+-]?\d+)"
# Leading optional white space, then a decimal number with optional fraction and exponent.
REAL_PREFIX_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def trim_spaces(col) -> Column:
    """Remove U+0020 spaces at both ends; tabs and non-breaking spaces stay."""
    return F.trim(as_column(col), F.lit(" "))


def is_blank(col) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    c = as_column(col)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def not_blank(col) -> Column:
    """True when the value has something other than spaces (never NULL)."""
    c = as_column(col)
    return c.isNotNull() & (trim_spaces(c) != F.lit(""))


def blank_to_null(col) -> Column:
    """Trim spaces and turn an empty result into NULL."""
    return F.nullif(trim_spaces(col), F.lit(""))


def int_prefix(col) -> Column:
    """Integer read from the leading numeric prefix, never failing.

    ``'4.0'`` is 4, ``'12abc'`` is 12, ``' -3'`` is -3, ``'1e3'`` is 1, text with
    no digits is 0, NULL stays NULL and a value outside the long range is NULL.
    """
    c = as_column(col)
    digits = F.regexp_extract(c, INT_PREFIX_PATTERN, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(digits == F.lit(""), F.lit(0).cast("bigint"))
        .otherwise(digits.try_cast("bigint"))
    )


def real_prefix(col) -> Column:
    """Double read from the leading decimal-number prefix, never failing.

    ``'1.5e2x'`` is 150.0, ``'NaN'`` and ``'n/a'`` are 0.0, NULL stays NULL.
    """
    c = as_column(col)
    number = F.regexp_extract(c, REAL_PREFIX_PATTERN, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(number == F.lit(""), F.lit(0.0).cast("double"))
        .otherwise(number.try_cast("double"))
    )


def has_open_paren(col) -> Column:
    """True when the cell contains ``(`` (NULL cells are false)."""
    return F.coalesce(F.instr(as_column(col), "(") > 0, F.lit(False))


def official_name(col) -> Column:
    """Text before the first ``(``, trimmed; empty when the cell has no ``(``, NULL when it is NULL."""
    c = as_column(col)
    return F.when(F.instr(c, "(") > 0, trim_spaces(F.substring_index(c, "(", 1))).when(c.isNotNull(), F.lit(""))


def official_country(col) -> Column:
    """Text from the first ``(`` on with every parenthesis removed, trimmed.

    ``'A (B) (C)'`` gives ``'B C'``; NULL when the cell has no ``(``.
    """
    c = as_column(col)
    pos = F.instr(c, "(")
    tail = F.substr(c, pos, F.length(c))
    return F.when(pos > 0, trim_spaces(F.translate(tail, "()", "")))


def fold_ascii(col) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(as_column(col), UPPER_ASCII, LOWER_ASCII)


def mentions(text, needle) -> Column:
    """Case-insensitive (A-Z only) substring test: does ``text`` contain ``needle``?"""
    return F.contains(fold_ascii(text), fold_ascii(needle))
