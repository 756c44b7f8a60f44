"""Column expressions for parsing numbers from raw input strings.

A valid number is a finite decimal with optional sign, fraction, exponent and surrounding spaces. Spark's cast
is more permissive (``NaN``, ``Infinity``, ``12d``, ``0x1p3``), so strings are validated by regex before casting.
These expressions never raise on any input, whether or not ANSI mode is enabled.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.rules import MISSING_MARKERS

_INTEGER_PATTERN = r"^ *+[+-]?\d++ *\z"
_PLAIN_DECIMAL_PATTERN = r"^ *+[+-]?\d++(\.\d*+)? *\z"
_NUMBER_PATTERN = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_INSIGNIFICANT_CHARS_PATTERN = r"^[ +.0-]++|[eE].*|[. ]"
# This many digits overflow every integer type, so there is no need to pad any further.
_OVERFLOW_DIGITS = 20


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def is_null_marker(text: Column) -> Column:
    """Return whether the text is one of the markers that upstream sources use for null."""
    return text.isin(*MISSING_MARKERS)


def is_missing(text: Column) -> Column:
    """Return whether the text is null or a null marker."""
    return F.isnull(text) | is_null_marker(text)


def is_integer(text: Column) -> Column:
    """Return whether the text contains only digits, with optional sign and surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Return whether the text parses as a finite double. The result is never null."""
    return F.coalesce(
        text.rlike(_NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < math.inf),
        F.lit(False),
    )


def parse_number(text: Column) -> Column:
    """Parse the text as a finite double, returning null if it is not a valid number."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse the text as a number truncated toward zero, returning null if it is invalid or overflows the type.

    The digits are never cast to a double, so ids above 2**53 stay exact.
    """
    plain_value = F.substring_index(text, ".", 1).try_cast(integer_type)
    scaled_value = _extract_integer_part(text).try_cast(integer_type)
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), plain_value).when(
        text.rlike(_NUMBER_PATTERN), scaled_value
    )


def _extract_integer_part(text: Column) -> Column:
    """Return the signed integer part of a numeric string after applying its exponent."""
    digits = F.regexp_replace(text, _INSIGNIFICANT_CHARS_PATTERN, "")
    scale = F.length(F.regexp_extract(text, r"\.(\d*)", 1))
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.+)", 1).try_cast("double"), F.lit(0)
    )
    integer_length = F.least(
        F.greatest(F.length(digits) - scale + exponent, F.lit(0)),
        F.lit(_OVERFLOW_DIGITS),
    )
    sign_prefix = F.when(F.ltrim(text).startswith("-"), "-0").otherwise("0")
    return F.concat(sign_prefix, F.rpad(digits, integer_length.cast("int"), "0"))
