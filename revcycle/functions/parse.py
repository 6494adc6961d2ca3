"""Strict, null-tolerant parsers for text delivered in CSV files.

A value that does not parse becomes NULL and its row is kept, so that data
quality problems show up in the checks instead of stopping a load.  All
parsers run inside the JVM as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the landing format treats as a missing value (compared after
# trimming spaces).  'Null' in mixed case is ordinary text.
NULL_TOKENS = ("", "NULL", "null", "NaN")

# Words accepted as booleans, compared case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Day-first dates: one- or two-digit day and month, four-digit year, nothing else.
DATE_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
DATE_FORMAT = "d-M-yyyy"

# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c) -> Column:
    """The value untrimmed, or NULL when its trimmed form is a null token."""
    c = _col(c)
    return F.when(~F.trim(c).isin(*NULL_TOKENS), c)


def raw_key(c) -> Column:
    """Grouping key of a raw table: untrimmed, with null tokens as NULL."""
    return null_tokens(c)


def clean_text(c) -> Column:
    """Trimmed text (spaces only, tabs are kept), NULL for null tokens."""
    t = F.trim(_col(c))
    return F.when(~t.isin(*NULL_TOKENS), t)


def is_plain_decimal(c) -> Column:
    return clean_text(c).rlike(DECIMAL_SHAPE)


def parse_date(c, date_format: str = DATE_FORMAT, shape: str = DATE_SHAPE) -> Column:
    """Day-first date; impossible days, other layouts and words give NULL."""
    t = clean_text(c)
    return F.when(t.rlike(shape), F.try_to_date(t, date_format))


def parse_whole(c) -> Column:
    """Whole number from a plain decimal, rounded half away from zero."""
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL_SHAPE),
                  t.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_money(c, precision: int = 18, scale: int = 2) -> Column:
    """Money as decimal(18,2), rounded half away from zero.

    Thousands separators, currency signs, words and values too large for the
    type give NULL.
    """
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL_SHAPE),
                  t.try_cast(f"decimal({precision},{scale})"))


def parse_bool(c) -> Column:
    """Boolean from the accepted words in any case; anything else is NULL."""
    t = F.lower(clean_text(c))
    return (F.when(t.isin(*TRUE_WORDS), F.lit(True))
            .when(t.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_list(c) -> Column:
    """Parts between semicolons, trimmed and lower-cased, without empty ones."""
    parts = F.transform(F.split(clean_text(c), ";"), lambda part: F.lower(F.trim(part)))
    return F.filter(parts, lambda part: part != "")
