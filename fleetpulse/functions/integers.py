"""Strict integer parsing.

Spark's cast from string to bigint trims blanks; telemetry only accepts an
optional sign followed by ASCII digits, within signed 64 bits.
"""

from pyspark.sql import Column, functions as F

# An optional sign followed by ASCII digits, nothing else.
STRICT_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """``text`` as a long when it is a sign and ASCII digits within 64 bits,
    else null (out-of-range values fail the cast and give null too)."""
    return F.when(text.rlike(STRICT_INTEGER_PATTERN), text.try_cast("bigint"))


def floor_to_multiple(value: Column, step: int) -> Column:
    """The largest multiple of ``step`` not above ``value`` (null on overflow)."""
    return F.try_subtract(value, F.pmod(value, F.lit(step).cast("bigint")))
