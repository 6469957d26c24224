"""DuckDB reference queries that the tests use to verify the exact (non-approximate) jobs.

They favour clear correctness over scalability. ``@name`` expands to the subquery in
``parts/name.sql``, and each input table must be registered as a view of the same name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load all available reference queries, keyed by job name."""
    return {
        resource.name.removesuffix(".sql"): _expand_fragments(
            resource.read_text("utf-8")
        )
        for resource in sorted(
            files(__name__).iterdir(), key=lambda resource: resource.name
        )
        if resource.name.endswith(".sql")
    }


def _expand_fragments(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return "\n" + _expand_fragments(
            (files(__name__) / "parts" / f"{match[1]}.sql").read_text("utf-8")
        )

    return re.sub(r"@(\w+)", load_fragment, sql)
