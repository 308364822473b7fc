"""Numeric string parsing, and floating-point division for templates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    lower,
    lpad,
    regexp_extract,
    try_divide,
    try_multiply,
    when,
)

from logflow.functions.columns import let, literal, to_column

# Magnitude suffixes and their multipliers.
MAGNITUDES = {
    "": 1,
    "k": 10**3,
    "m": 10**6,
    "g": 10**9,
    "ki": 2**10,
    "mi": 2**20,
    "gi": 2**30,
}
NOT_A_NUMBER = "NaN"

_SUFFIXED_INT_PATTERN = r"(?i)\A([+-]?[0-9]++)((?:[kmg]i?)?)b?\z"
_MILLION = 10**6


def parse_int32(text: Column | str) -> Column:
    """Parse an optional sign and ASCII digits, with no whitespace, as a 32-bit integer. Return null if invalid."""
    text = to_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("int"))


def parse_digits(text: Column | str, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` (at most 18) ASCII digits as a 64-bit integer. Return null if invalid."""
    text = to_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_suffixed(text: Column | str) -> Column:
    """Parse an integer such as ``500M``, ``12Gi`` or ``-3kB``. Return null on invalid input or 64-bit overflow."""
    mantissa = regexp_extract(text, _SUFFIXED_INT_PATTERN, 1).try_cast("bigint")
    multiplier = literal(MAGNITUDES, "map<string,bigint>")[
        lower(regexp_extract(text, _SUFFIXED_INT_PATTERN, 2))
    ]
    return try_multiply(mantissa, multiplier)


def float_div(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two suffixed integers and format the result to six decimal places, or as ``NaN`` if undefined."""
    quotient = try_divide(parse_suffixed(dividend), parse_suffixed(divisor))
    return coalesce(let(quotient, _format_six_decimals), lit(NOT_A_NUMBER))


def _format_six_decimals(value: Column) -> Column:
    """Format a double of magnitude at most 2**63 to match C's ``%f``.

    The JVM's formatter rounds the double's shortest decimal representation half-up. C rounds the
    exact binary value half-to-even, so the digits are computed here with exact arithmetic.
    """
    magnitude = F.abs(value)
    fraction = magnitude % 1
    # Only 2**63 itself overflows a bigint.
    integer_part = coalesce(
        when(magnitude < 2.0**63, magnitude.cast("bigint")),
        lit(str(2**63)).cast("decimal(20,0)"),
    )
    # Read the sign from the string, since a numeric comparison cannot distinguish -0.0 from 0.0.
    sign = when(value.cast("string").startswith("-"), "-").otherwise("")

    def format_decimal(millionths: Column) -> Column:
        carry = (millionths == _MILLION).cast("int")
        decimals = lpad((millionths % _MILLION).cast("string"), 6, "0")
        return concat(sign, (integer_part + carry).cast("string"), lit("."), decimals)

    return let(_round_to_millionths(fraction), format_decimal)


def _round_to_millionths(fraction: Column) -> Column:
    # Split at bit 38 so that both parts can be multiplied by a million without rounding error.
    low_bits = fraction % 2.0**-38
    scaled_high = (fraction - low_bits) * _MILLION
    rounded_down = floor(scaled_high)
    midpoint_offset = (scaled_high - rounded_down - 0.5) + low_bits * _MILLION
    return rounded_down + when(midpoint_offset > 0, 1).when(
        midpoint_offset == 0, rounded_down % 2
    ).otherwise(0)
