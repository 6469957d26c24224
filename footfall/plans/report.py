"""Build the session report from access logs: two Parquet tables and two one-line text files.

``SessionizedCounts``  hits per session
``EngagedClients``     clients with multi-hit sessions, most engaged first
``AvgDuration.txt``    average session duration
``UniqueUrl.txt``      unique URLs per session
``Run.json``           run metadata: options, exact totals and completed outputs
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import sum_or_zero
from footfall.functions.report_lines import (
    duration_line,
    parse_leading_number,
    url_line,
)
from footfall.functions.times import MICROS_PER_SECOND
from footfall.operators import measures
from footfall.operators.parsing import parse_hits
from footfall.operators.ranking import with_global_row_number
from footfall.operators.sessions import (
    ANCHORED,
    DEFAULT_RULE,
    DEFAULT_WINDOW_S,
    SessionRule,
    sessionize,
)
from footfall.operators.skew import lookup
from footfall.runtime import cached, checkpoint, staged
from footfall.sources import files
from footfall.sources.log_files import read_log

log = logging.getLogger(__name__)

# Downstream consumers depend on these output names.
SESSIONIZED_COUNTS = "SessionizedCounts"
ENGAGED_CLIENTS = "EngagedClients"
AVG_DURATION = "AvgDuration.txt"
UNIQUE_URL = "UniqueUrl.txt"
OUTPUTS = (SESSIONIZED_COUNTS, ENGAGED_CLIENTS, AVG_DURATION, UNIQUE_URL)
RUN_RECORD = "Run.json"
PREVIEW_ROWS = 20

# Maps each option's allowed values to the columns they select.
OPTION_CHOICES = {
    "average_per": {"hit": "multi_hit_hits", "session": "multi_hit_sessions"},
    "unique_urls": {"once_only": "once_only_urls", "distinct": "distinct_urls"},
    "engagement": {"mean": "avg_duration_s", "longest": "longest_duration_s"},
}

# Standard web analytics definitions, normally used with inactivity sessions.
CONVENTIONAL_OPTIONS = {
    "average_per": "session",
    "unique_urls": "distinct",
    "engagement": "longest",
}


@dataclass(frozen=True)
class ReportOptions:
    """Metric definitions for the report.

    Attributes:
        rule: The sessionization rule.
        average_per: Divide the multi-hit sessions' total duration by their hit count (``hit``) or
            by their session count (``session``).
        unique_urls: Count URLs hit exactly once (``once_only``) or distinct URLs (``distinct``).
        engagement: Rank clients by their ``mean`` or their ``longest`` multi-hit session duration.
    """

    rule: SessionRule = DEFAULT_RULE
    average_per: str = "hit"
    unique_urls: str = "once_only"
    engagement: str = "mean"

    def __post_init__(self) -> None:
        for option, choices in OPTION_CHOICES.items():
            if getattr(self, option) not in choices:
                raise ValueError(f"{option} must be one of: {', '.join(choices)}")

    def column(self, option: str) -> Column:
        """Return the column selected by the configured value of ``option``."""
        return F.col(OPTION_CHOICES[option][getattr(self, option)])


DEFAULT_OPTIONS = ReportOptions()


@dataclass(frozen=True)
class Report:
    """Reader for a report folder that rejects outputs the latest run did not complete."""

    spark: SparkSession
    folder: str

    def record(self) -> dict:
        """Return the latest run's ``options``, completed ``outputs`` and exact ``totals``."""
        return json.loads(files.read_text(self.spark, f"{self.folder}/{RUN_RECORD}"))

    def table(self, output: str) -> DataFrame:
        """Read an output. Text outputs have one ``summary_line`` row with no trailing newline."""
        if output not in self.record()["outputs"]:
            raise FileNotFoundError(
                f"the latest run in {self.folder} did not finish {output}"
            )
        path = f"{self.folder}/{output}"
        if output in (AVG_DURATION, UNIQUE_URL):
            return self.spark.read.schema("summary_line string").text(path)
        return self.spark.read.parquet(path)

    def stacked(self) -> DataFrame:
        """Union all four outputs, labeled by ``result_name``. Missing columns are null."""
        output_dfs = [
            self.table(output).select(
                F.lit(output.removesuffix(".txt")).alias("result_name"), "*"
            )
            for output in OUTPUTS
        ]
        combined = output_dfs[0]
        for df in output_dfs[1:]:
            combined = combined.unionByName(df, allowMissingColumns=True)
        return combined

    def figures(self) -> DataFrame:
        """Return one row of summary metrics computed from the four written outputs."""

        def get_summary_line(output: str) -> Column:
            matches_output = F.col("result_name") == output.removesuffix(".txt")
            return F.max(F.when(matches_output, F.col("summary_line")))

        return self.stacked().agg(
            F.count("hit_count").alias("sessions"),
            sum_or_zero("hit_count").alias("hits"),
            F.count("place").alias("engaged_clients"),
            parse_leading_number(get_summary_line(AVG_DURATION), "double").alias(
                "seconds"
            ),
            F.coalesce(
                parse_leading_number(get_summary_line(UNIQUE_URL), "long"), F.lit(0)
            ).alias("unique_urls"),
        )

    def show(self, num_rows: int = PREVIEW_ROWS) -> None:
        """Print the first rows of both Parquet outputs."""
        self.table(ENGAGED_CLIENTS).orderBy("place").show(num_rows, truncate=False)
        preview_session_counts(self.table(SESSIONIZED_COUNTS), num_rows).show(
            num_rows, truncate=False
        )


def run_report(
    spark: SparkSession,
    log_path: str,
    folder: str,
    window_s: int = DEFAULT_WINDOW_S,
    rule: str = ANCHORED,
    **definitions: str,
) -> Report:
    """Write the full report for the log files at ``log_path``, overwriting any previous report.

    ``definitions`` are the remaining :class:`ReportOptions` fields. A missing log, an invalid
    option or an output path that overlaps the log raises an error before anything is written.
    """
    options = ReportOptions(SessionRule(rule, window_s), **definitions)
    lines = read_log(spark, log_path)
    for path in (f"{folder}/{output}" for output in OUTPUTS):
        if files.is_within_folder(spark, path, log_path) or files.is_within_folder(
            spark, log_path, path
        ):
            raise ValueError(f"the output {path} overlaps the log {log_path}")
    return write_report(lines, folder, options)


def write_report(
    lines: DataFrame,
    folder: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    outputs: Sequence[str] = OUTPUTS,
) -> Report:
    """Write the requested report outputs for a DataFrame of raw log lines."""
    for output in iter_report_steps(lines, folder, options, outputs):
        log.info("wrote %s/%s", folder, output)
    return Report(lines.sparkSession, folder)


def iter_report_steps(
    lines: DataFrame,
    folder: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    outputs: Sequence[str] = OUTPUTS,
) -> Iterator[str]:
    """Write the outputs sequentially, yielding each name once it is written.

    Lines are parsed and sessionized once for all outputs. The run record is reset first and
    updated after every output, so stale files from an interrupted run are never read as current.
    """
    if not folder:
        raise ValueError("the report needs an output folder")
    if unknown := set(outputs) - set(OUTPUTS):
        raise ValueError(f"unknown outputs: {', '.join(sorted(unknown))}")
    spark = lines.sparkSession
    record = {"options": asdict(options), "outputs": [], "totals": None}

    def save_record() -> None:
        files.write_text(
            spark, f"{folder}/{RUN_RECORD}", json.dumps(record, default=int) + "\n"
        )

    sessions = _sessionize_for_outputs(outputs, _parse_raw_lines(lines), options.rule)
    save_record()
    for output in outputs:
        path = f"{folder}/{output}"
        if output == SESSIONIZED_COUNTS:
            session_counts(sessions).write.mode("overwrite").parquet(path)
        elif output == ENGAGED_CLIENTS:
            engagement_ranking(sessions, options).write.mode("overwrite").parquet(path)
        else:
            record["totals"] = (
                record["totals"]
                or summarize_sessions(sessions, options).first().asDict()
            )
            line = record["totals"][
                "duration_line" if output == AVG_DURATION else "url_line"
            ]
            files.write_text(spark, path, line + "\n")
        record["outputs"].append(output)
        save_record()
        yield output


@contextmanager
def parsed_once(lines: DataFrame) -> Iterator[None]:
    """Cache the parsed ``lines`` for all reports in the block, regardless of their options.

    Spark identifies a cached log by its path, so its files must not change during the block.
    """
    with cached(_parse_raw_lines(lines)):
        yield


def session_counts(sessions: DataFrame) -> DataFrame:
    """Return the hit count of each session."""
    return sessions.select("client", "session_start", "hit_count")


def preview_session_counts(
    sessions: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of :func:`session_counts`, ordered by client and time."""
    return session_counts(sessions).orderBy("client", "session_start").limit(num_rows)


def engagement_ranking(
    sessions: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Rank clients with a multi-hit session by descending engagement. ``place`` is the rank."""
    if options.engagement == "mean":
        ranked = with_global_row_number(
            measures.client_tally(sessions), measures.engagement_sort_keys()
        )
    else:
        max_duration = (F.max("duration_us") / MICROS_PER_SECOND).alias(
            "longest_duration_s"
        )
        clients = (
            sessions.filter(measures.is_multi_hit()).groupBy("client").agg(max_duration)
        )
        ranked = with_global_row_number(
            clients, [F.desc("longest_duration_s"), "client"]
        )
    return ranked.select("client", options.column("engagement"), "place")


def summarize_sessions(
    sessions: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row of totals, averages and summary lines, even for empty input."""
    return _with_summary_lines(measures.session_totals(sessions), options)


def summarize_by_balancer(
    lines: DataFrame, deliveries: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return both summary lines per load balancer in ``deliveries``, each sessionized separately."""
    file_balancers = deliveries.select("file_id", "balancer")
    matched_lines = lookup(
        lines, file_balancers, "file_id", salt=["line_id"], how="inner"
    )
    hits = staged(parse_hits(matched_lines.select("balancer", "raw_line")))
    rule = replace(options.rule, keys=("balancer", *options.rule.keys))
    sessions = measures.sessions_with_urls(hits, rule)
    balancers = deliveries.select("balancer").distinct()
    totals = balancers.join(
        measures.session_totals(sessions, "balancer"), "balancer", "left"
    )
    return _with_summary_lines(totals, options).select(
        "balancer", "duration_line", "url_line"
    )


def _parse_raw_lines(lines: DataFrame) -> DataFrame:
    return parse_hits(lines.select("raw_line"))


def _sessionize_for_outputs(
    outputs: Sequence[str], hits: DataFrame, rule: SessionRule
) -> DataFrame:
    """Sessionize hits, adding URL counts only if an output needs them. Each line is parsed once."""
    needs_urls = UNIQUE_URL in outputs
    projected_hits = hits if needs_urls else hits.select(*rule.keys, rule.time)
    # If parsed_once cached the hits, it is responsible for unpersisting them.
    is_cached = hits.storageLevel != StorageLevel.NONE
    with (
        nullcontext(projected_hits) if is_cached else cached(projected_hits)
    ) as cached_hits:
        return checkpoint(
            (measures.sessions_with_urls if needs_urls else sessionize)(
                cached_hits, rule
            )
        )


def _with_summary_lines(totals: DataFrame, options: ReportOptions) -> DataFrame:
    duration = F.col("total_duration_us")
    divisor = options.column("average_per")
    summary_cols = {
        "seconds": measures.mean_seconds(duration, divisor),
        "duration_line": duration_line(duration, divisor),
    }
    if "once_only_urls" in totals.columns:
        urls = options.column("unique_urls")
        sessions = F.col("sessions")
        summary_cols.update(
            urls=F.try_divide(urls, sessions), url_line=url_line(urls, sessions)
        )
    return totals.withColumns(summary_cols)
