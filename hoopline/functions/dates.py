"""Date and timestamp expressions. Dates are always in UTC, regardless of the session time zone."""

from __future__ import annotations

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_INSTANT = (
    rf"^{_DAY}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?(Z|[+-]\d{{2}}(:?\d{{2}})?)\z"
)
_LENGTH_THROUGH_MINUTES = len("2025-06-01T23:30")


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def format_day(timestamp: str, pattern: str) -> str:
    return f"date_format({utc_day(timestamp)}, '{pattern}')"


def format_month_key(timestamp: str) -> str:
    """Format the month as a sortable key, such as ``2024-11``."""
    return format_day(timestamp, "yyyy-MM")


def format_month_label(timestamp: str) -> str:
    """Format the month as an English label, such as ``November 2024``."""
    return format_day(timestamp, "MMMM yyyy")


def parse_day(text: str) -> str:
    """Parse a date in strict ``YYYY-MM-DD`` format; null otherwise."""
    return rf"IF({text} RLIKE r'^{_DAY}\z', try_cast({text} AS DATE), NULL)"


def parse_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset and optional seconds; null otherwise.

    A plain Spark cast accepts partial dates and rejects a zone that directly follows the minutes.
    """
    seconds_pos = _LENGTH_THROUGH_MINUTES + 1
    with_seconds = (
        f"IF(substr({text}, {seconds_pos}, 1) = ':', {text},"
        f" overlay({text} PLACING ':00' FROM {seconds_pos} FOR 0))"
    )
    return (
        f"IF({text} RLIKE r'{_INSTANT}', try_cast({with_seconds} AS TIMESTAMP), NULL)"
    )


def newest_first(timestamp: str) -> list[str]:
    """Return ascending sort keys that put the latest timestamp first and nulls last."""
    return [f"{timestamp} IS NULL", f"-unix_micros({timestamp})"]


def oldest_first(timestamp: str) -> list[str]:
    """Return ascending sort keys that put the earliest timestamp first and nulls last."""
    return [f"{timestamp} IS NULL", f"unix_micros({timestamp})"]
