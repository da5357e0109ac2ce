"""Column expressions that parse, divide and round numbers. None of them raises on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import WHITESPACE

# Spark's casts also accept "1d", "NaN" and control characters, so validate with a regex first.
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x for finite values and NaN otherwise. Referencing ``number`` only once keeps
    # the generated code for a wide row small enough for the JVM to compile.
    return F.nanvl(number % float("inf"), F.lit(None))


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    return F.when(F.abs(number) < float(2**63), number.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null for other input or on overflow."""
    return F.regexp_extract(text, _INTEGER, 0).try_cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent as a finite double, or return null."""
    return finite_or_null(F.regexp_extract(text, _DECIMAL, 0).try_cast("double"))


def strip_number_formatting(text: Column) -> Column:
    """Strip the store's number formatting, so that ``" 1,000+ "`` becomes ``"1000"``."""
    return F.btrim(F.translate(text, ",+", ""), F.lit(WHITESPACE))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, all in double precision.

    This matches NumPy and pandas. ``round`` and ``bround`` use the number's decimal representation
    instead and give a different last digit for some values.
    """
    scale = float(10**decimals)
    return F.rint(number * scale) / scale


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products of counts neither overflow nor lose precision."""
    return count.cast("decimal(38,0)")
