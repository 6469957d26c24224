"""Field parsers for load-balancer access-log lines.

Lines are split on ASCII whitespace and fields are extracted by position. Quotes matter only for
the user agent and later fields, so malformed trailing fields never cause a hit to be rejected.
"""

from __future__ import annotations

import functools
import operator
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class FieldIndex(IntEnum):
    """Positions of the leading fields."""

    TIME = 0
    BALANCER = 1
    CLIENT = 2
    BACKEND = 3
    REQUEST_SECONDS = 4
    BACKEND_SECONDS = 5
    RESPONSE_SECONDS = 6
    STATUS = 7
    BACKEND_STATUS = 8
    RECEIVED_BYTES = 9
    SENT_BYTES = 10
    METHOD = 11
    URI = 12

    def of(self, tokens: Column | str = "tokens") -> Column:
        """Return this field's raw value, or null if the line has too few tokens."""
        return F.get(tokens, self.value)


PARSE_OK = "ok"

# Timestamps are parsed to five fractional digits. The sixth is ignored; the zone suffix follows it.
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{5}"
_TIMESTAMP_LENGTH = 25
_TIMEZONE_POSITION = 27
_ADDRESS_PORT_PATTERN = r"^[^:]*:[^:]+:*\z"
_IRREGULAR_SPACING = ("\t", "\n", "\v", "\f", "\r", "  ")


def tokenize_line(line: Column) -> Column:
    """Split a line into its leading fields, with the unsplit remainder as the last element.

    Nearly all lines use only single spaces and take a fast path that avoids a regex split.
    """
    limit = len(FieldIndex) + 1
    needs_regex = functools.reduce(operator.or_, map(line.contains, _IRREGULAR_SPACING))
    return F.when(needs_regex, F.split(line, r"\s+", limit)).otherwise(
        F.split(line, " ", limit)
    )


def parse_timestamp(tokens: Column) -> Column:
    """Parse the timestamp as UTC, truncated to 10-microsecond precision; null if invalid."""
    raw_ts = FieldIndex.TIME.of(tokens)
    ts = F.concat(F.substring(raw_ts, 1, _TIMESTAMP_LENGTH), F.lit("Z")).try_cast(
        "timestamp"
    )
    return F.when(raw_ts.rlike(_TIMESTAMP_PATTERN), ts)


def extract_client_address(tokens: Column) -> Column:
    """Return the client address without its port."""
    return F.substring_index(FieldIndex.CLIENT.of(tokens), ":", 1)


def get_parse_status(tokens: Column, ts: Column) -> Column:
    """Return ``ok``, or the reason code of the first failed validation check."""
    return (
        F.when(F.coalesce(FieldIndex.URI.of(tokens), F.lit("")) == "", "too_few_tokens")
        .when(ts.isNull(), "bad_timestamp")
        .when(
            F.substring(FieldIndex.TIME.of(tokens), _TIMEZONE_POSITION, 1) != "Z",
            "bad_zone",
        )
        .when(~FieldIndex.CLIENT.of(tokens).rlike(_ADDRESS_PORT_PATTERN), "bad_client")
        .otherwise(PARSE_OK)
    )


def parse_seconds(text: Column) -> Column:
    """Parse an unsigned decimal number; null for sentinels such as ``-1``, ``-`` and ``NaN``."""
    return F.when(text.rlike(r"^\d+(\.\d+)?\z"), text.try_cast("double"))


def parse_count(text: Column, max_digits: int = 18) -> Column:
    """Parse an unsigned integer of up to ``max_digits`` digits; null if invalid."""
    return F.when(text.rlike(rf"^\d{{1,{max_digits}}}\z"), text.try_cast("long"))


def null_if_dash(text: Column) -> Column:
    """Replace the log's ``-`` placeholder for missing values with null."""
    return F.nullif(text, F.lit("-"))


def has_status_class(status: Column, first_digit: int) -> Column:
    """Check for a three-digit status starting with ``first_digit``, e.g. 5 for server errors."""
    return status.rlike(rf"^{first_digit}\d\d\z")


def extract_http_method(tokens: Column) -> Column:
    """Return the HTTP method without the request's opening quote."""
    method = FieldIndex.METHOD.of(tokens)
    return F.when(method.startswith('"'), F.substr(method, F.lit(2))).otherwise(method)


def split_on_quotes(line: Column) -> Column:
    """Split the line on every double quote."""
    return F.split(line, '"')


def extract_user_agent(parts: Column) -> Column:
    """Return the text between the third and last double quotes; null with fewer than four."""
    num_agent_parts = F.size(parts) - 4
    return F.when(
        num_agent_parts > 0, F.array_join(F.slice(parts, 4, num_agent_parts), '"')
    )


def extract_trailing_token(parts: Column, position: int) -> Column:
    """Return a token after the user agent (0 = TLS cipher, 1 = protocol), or null if missing."""
    tokens = F.regexp_extract_all(F.element_at(parts, -1), F.lit(r"\S+"), 0)
    return F.when(F.size(parts) > 4, F.get(tokens, position))
