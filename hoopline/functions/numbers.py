"""Number parsing and formatting expressions. Invalid input returns null instead of raising."""

from __future__ import annotations

MISSING_TEXT = "n/a"

INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
_DECIMAL_PATTERN = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def parse_integer(text: str) -> str:
    """Parse an integer with an optional sign and surrounding whitespace."""
    return rf"IF({text} RLIKE r'^{INTEGER_PATTERN}\z', try_cast({text} AS INT), NULL)"


def _is_decimal(text: str) -> str:
    """Check for decimal syntax; a plain Spark cast also accepts ``NaN``, ``7d`` and hexadecimal."""
    return rf"{text} RLIKE r'^{_DECIMAL_PATTERN}\z'"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number with an optional exponent."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({_is_decimal(text)} AND abs({value}) < double('inf'), {value}, NULL)"


def parse_whole_decimal(text: str) -> str:
    """Parse an integer-valued decimal that fits in an INT, such as ``98.0``.

    The check inspects the digits, because casting to double would round off a tiny fraction.
    """
    integer_part, fraction_part, exponent = (
        rf"regexp_extract({text}, r'(?=[\d.])(\d*)\.?(\d*)[eE]?([+-]?\d*)', {group})"
        for group in (1, 2, 3)
    )
    last_nonzero_pos = (
        f"length(trim(TRAILING '0' FROM {integer_part} || {fraction_part}))"
    )
    point_pos = f"length({integer_part}) + coalesce(try_cast({exponent} AS DOUBLE), 0)"
    is_plain_int = rf"{text} RLIKE r'^-?\d+(\.0)?\z'"
    is_integral = f"{is_plain_int} OR {_is_decimal(text)} AND {last_nonzero_pos} <= greatest({point_pos}, 0)"
    return f"IF({is_integral}, try_cast(try_cast({text} AS DOUBLE) AS INT), NULL)"


def safe_abs(value: str) -> str:
    """Return the absolute value; null for the minimum integer, whose negation overflows."""
    return f"IF({value} < 0, try_subtract(0, {value}), {value})"


def format_percent(ratio: str) -> str:
    """Format a ratio as a percentage, such as ``62.5%``, using half-even rounding."""
    return f"coalesce(concat(format_number({ratio} * 100, 1), '%'), '{MISSING_TEXT}')"


def format_count(count: str) -> str:
    """Truncate to an integer and format with thousands separators, such as ``1,204``."""
    return f"coalesce(format_number(CAST({count} AS BIGINT), 0), '{MISSING_TEXT}')"


def format_metric(value: str) -> str:
    """Format an evaluation metric to three decimal places, such as ``0.838``."""
    return f"coalesce(format_number({value}, 3), '{MISSING_TEXT}')"
