"""Formatting and parsing of the session report's output lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.numbers import format_ratio
from footfall.functions.times import MICROS_PER_SECOND

# Report line templates. Downstream consumers parse this exact wording.
DURATION_LINE = "%s seconds"
URL_LINE = "%d %d => avg unique per session %s"
CLIENT_LINE = "client: %s %s"
NO_DATA_LINE = "Not enough data"


def duration_line(total_duration_us: Column, divisor: Column) -> Column:
    """Format the average session duration in seconds, to six decimal places."""
    line = F.format_string(
        DURATION_LINE, format_ratio(total_duration_us, divisor, 6, MICROS_PER_SECOND)
    )
    return F.when(divisor > 0, line).otherwise(NO_DATA_LINE)


def url_line(url_count: Column, session_count: Column) -> Column:
    """Format the unique URL count, the session count and their ratio to four decimal places."""
    line = F.format_string(
        URL_LINE, url_count, session_count, format_ratio(url_count, session_count, 4)
    )
    return F.when(session_count > 0, line).otherwise(NO_DATA_LINE)


def format_client_line(
    client: Column, total_duration_us: Column, session_count: Column
) -> Column:
    """Format a client and its average session duration in seconds, to six decimal places."""
    avg_duration = format_ratio(total_duration_us, session_count, 6, MICROS_PER_SECOND)
    return F.format_string(CLIENT_LINE, client, avg_duration)


def parse_leading_number(line: Column | str, data_type: str) -> Column:
    """Parse a summary line's leading number as ``data_type``; null if the line reports no data."""
    return F.substring_index(line, " ", 1).try_cast(data_type)
