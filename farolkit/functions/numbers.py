"""Decimal-point numbers as the branch files write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ustrip

# Optional sign, digits with an optional point and fraction (or a point and digits),
# optional exponent.  Comma decimals, currency, percent signs, units and NaN do not match.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Digits without white space or exponent, too few to overflow: the usual shape.
PLAIN_NUMBER = r"^[+-]?[0-9]{1,300}(?:\.[0-9]*)?\z"

_INF = float("inf")


def decimal_or_null(trimmed: Column) -> Column:
    """Double of an already trimmed decimal-point number (infinite on overflow), else null.

    `try_cast` alone would accept 'NaN', 'Infinity', '1d' and '3F', hence the pattern guard.
    """
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def finite_or_null(v: Column) -> Column:
    """Null for infinite (overflowed) values."""
    return F.when(F.abs(v) < F.lit(_INF), v)


def parse_decimal(c: Column) -> Column:
    """Finite double of a decimal-point number, white space around it allowed; null for anything else."""
    text = c.cast("string")
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")).otherwise(finite_or_null(decimal_or_null(ustrip(text))))
