"""Network prefixes for client IP addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4_PATTERN = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\z"


def get_network_prefixes(address: Column) -> Column:
    """Return the /24, /16 and /8 prefixes (``other`` if not IPv4), always followed by ``all``."""
    ipv4_prefixes = F.array(
        F.concat(F.substring_index(address, ".", 3), F.lit(".0/24")),
        F.concat(F.substring_index(address, ".", 2), F.lit(".0.0/16")),
        F.concat(F.substring_index(address, ".", 1), F.lit(".0.0.0/8")),
        F.lit("all"),
    )
    return F.when(address.rlike(_IPV4_PATTERN), ipv4_prefixes).otherwise(
        F.lit(["other", "all"])
    )
