"""Strict number parsing and deterministic rounding. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    length,
    lit,
    regexp_extract,
    repeat,
    rint,
    rtrim,
    try_divide,
    when,
)

# Capture groups: sign, integer digits, fraction digits, exponent. Spark's own casts are more
# lenient, accepting values such as "1d" and "NaN".
_DECIMAL_PATTERN = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)

_BIGINT_LIMIT = float(2**63)
_BIGINT_DIGITS = 19


def parse_numeric(text: Column) -> Column:
    """Parse a finite ASCII decimal such as ``+1``, ``.5`` or ``1e2`` as a double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_whole_number(text: Column) -> Column:
    """Parse an ASCII decimal such as ``120.0`` or ``1.2e2`` as bigint, if integral and in range.

    The exponent is applied to the digit string, because a double loses precision on long numbers.
    """
    sign, integer_part, fraction_part, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, i) for i in range(1, 5)
    )
    significand = rtrim(concat(integer_part, fraction_part), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = shift + length(integer_part) - length(significand)
    digits = concat(sign, significand, repeat(lit("0"), trailing_zeros.cast("int")))
    value = when(significand == "", 0).when(
        trailing_zeros.between(0, _BIGINT_DIGITS), digits.try_cast("bigint")
    )
    return when(text.rlike(_DECIMAL_PATTERN), value)


def whole_number(number: Column) -> Column:
    """Cast a double to bigint if it is integral and in range, otherwise return null."""
    in_range = (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT)
    return when(in_range & (number == rint(number)), number.cast("bigint"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def round_places(number: Column, places: int) -> Column:
    """Round the scaled double half away from zero, so that 29/200 gives 0.14.

    Spark's ``round`` uses the shortest decimal representation instead and would give 0.15.
    """
    scale = 10.0**places
    return F.round(number * scale) / scale


def round_whole(number: Column) -> Column:
    """Round to a bigint, half to even."""
    return rint(number).cast("bigint")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact sort key for a ratio of counts between 0 and 1.

    The key holds the first 124 fractional bits. A double has 53 bits of precision, too few to
    distinguish all ratios once the counts exceed a hundred million.
    """
    scale = lit(2**62).cast("decimal(19,0)")
    divisor = denominator.cast("decimal(19,0)")
    scaled = numerator.cast("decimal(18,0)") * scale
    scaled_remainder = (scaled % divisor).cast("decimal(18,0)") * scale
    return array(
        call_function("div", scaled, divisor),
        call_function("div", scaled_remainder, divisor),
    )
