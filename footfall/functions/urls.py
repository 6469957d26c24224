"""Extract URL components without decoding or case-folding them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_query_and_fragment(uri: Column | str) -> Column:
    """Return the URL without its query string and fragment."""
    return F.substring_index(F.substring_index(uri, "?", 1), "#", 1)


def extract_section(uri: Column | str) -> Column:
    """Return the first path segment, such as ``item``; empty for a home page or an invalid URL."""
    return F.regexp_extract(uri, r"^[a-z]+://[^/?#]*/([^/?#]*)", 1)


def extract_query_parameter(uri: Column | str, name: str) -> Column:
    """Return the first value of a query parameter, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(uri, rf"[?&]\Q{name}\E=([^&#]*)", 1), F.lit(""))
