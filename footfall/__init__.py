"""Session analytics for web access logs and other event tables, on Spark."""

from footfall.operators.measures import client_tally, session_totals, sessions_with_urls
from footfall.operators.parsing import check_lines, parse_hits, parse_requests
from footfall.operators.sessions import (
    ANCHORED,
    INACTIVITY,
    SessionRule,
    sessionize,
    tag_sessions,
)
from footfall.plans.report import Report, ReportOptions, run_report
from footfall.runtime import build_session
from footfall.sources.log_files import read_log

__all__ = [
    "ANCHORED",
    "INACTIVITY",
    "Report",
    "ReportOptions",
    "SessionRule",
    "build_session",
    "check_lines",
    "client_tally",
    "parse_hits",
    "parse_requests",
    "read_log",
    "run_report",
    "session_totals",
    "sessionize",
    "sessions_with_urls",
    "tag_sessions",
]
