"""Number tests on text and on doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction,
# and an optional exponent.  Rejects empty text, NaN, infinities and words.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer as text: optional sign and digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def decimal_text(text: Column) -> Column:
    """The double value of finite decimal text, NULL for anything else."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(is_finite(value), value)


def integer_text(text: Column) -> Column:
    """The BIGINT value of integer text, NULL for anything else."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def is_finite(x: Column) -> Column:
    """True for a double that is neither NaN nor infinite; NULL stays NULL."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_whole(x: Column) -> Column:
    """True for a finite double with no fractional part."""
    return is_finite(x) & (x == F.floor(x))
