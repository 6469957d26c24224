"""Session analytics for web access logs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from footfall.incremental import (
    anchored_sessions,
    distinct_hits,
    engaged_clients,
    inactivity_sessions,
    log_load,
    rollover,
)
from footfall.operators.sessions import (
    ANCHORED,
    DEFAULT_WINDOW_S,
    INACTIVITY,
    SessionRule,
)
from footfall.plans.report import OPTION_CHOICES, DEFAULT_OPTIONS, run_report
from footfall.queries import get_catalog
from footfall.runtime import build_session
from footfall.sources.store import Store
from footfall.sources.tables import read_feed, read_hits, read_table
from footfall.streaming import anchored, logs, watermarked
from footfall.streaming.jobs import await_queries

REPORT_OPTION_HELP = {
    "average_per": "what to divide the total session time by",
    "unique_urls": "which of a session's URLs count as unique",
    "engagement": "which session duration ranks a client",
}
SESSION_MERGE_JOBS = {
    "anchored-sessions": anchored_sessions.merge_delivery,
    "inactivity-sessions": inactivity_sessions.merge_delivery,
    "engaged-clients": engaged_clients.merge_delivery,
}
STREAM_JOBS = {
    "log-ingest": logs.LogIngest,
    "live-report": logs.LiveReport,
    "anchored-sessions": anchored.AnchoredSessions,
    "engaged-clients": anchored.EngagedClients,
    "inactivity-sessions": watermarked.InactivitySessions,
    "traffic-windows": watermarked.TrafficWindows,
    "distinct-hits": watermarked.DistinctHits,
    "abandoned-baskets": watermarked.AbandonedBaskets,
}
_PATH_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid arguments."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERRORS
        ):
            raise
        print(f"footfall: error: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    data_dir_kwargs = {"help": "the folder that holds the input tables"}
    store_kwargs = {"help": "the folder of the stored tables"}
    window_kwargs = {
        "type": _window,
        "default": DEFAULT_WINDOW_S,
        "help": "the session window in whole seconds (default: %(default)s)",
    }

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report_parser = add_command("report", _cmd_report)
    report_parser.add_argument(
        "log_path", help="a plain or gzip log file, a folder of them, or a glob"
    )
    report_parser.add_argument(
        "output", help="the report's folder; an earlier report in it is replaced"
    )
    report_parser.add_argument("window", nargs="?", **window_kwargs)
    report_parser.add_argument(
        "--rule",
        choices=(ANCHORED, INACTIVITY),
        default=ANCHORED,
        help="count the window from a session's first hit or its latest (default: %(default)s)",
    )
    for option, help_text in REPORT_OPTION_HELP.items():
        report_parser.add_argument(
            "--" + option.replace("_", "-"),
            choices=OPTION_CHOICES[option],
            default=getattr(DEFAULT_OPTIONS, option),
            help=f"{help_text} (default: %(default)s)",
        )

    add_command("list", _cmd_list)

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument("job", help="a name shown by the list command")
    run_parser.add_argument("data_dir", **data_dir_kwargs)
    run_parser.add_argument(
        "--output", help="a new Parquet folder for the result; otherwise it is shown"
    )
    run_parser.add_argument(
        "--folder", help="where a job that stores tables or a report keeps them"
    )

    load_parser = add_command("load", _cmd_load)
    load_parser.add_argument("data_dir", **data_dir_kwargs)
    load_parser.add_argument("store", **store_kwargs)

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("table", choices=["distinct-hits", *SESSION_MERGE_JOBS])
    merge_parser.add_argument("data_dir", **data_dir_kwargs)
    merge_parser.add_argument(
        "delivery", help="the name of the delivery's table, such as new_hits"
    )
    merge_parser.add_argument("store", **store_kwargs)
    merge_parser.add_argument("--window", **window_kwargs)

    rollover_parser = add_command("roll-over", _cmd_rollover)
    rollover_parser.add_argument("data_dir", **data_dir_kwargs)
    rollover_parser.add_argument("store", **store_kwargs)
    cutoff_group = rollover_parser.add_mutually_exclusive_group(required=True)
    cutoff_group.add_argument(
        "--until", type=dt.date.fromisoformat, help="the first UTC date to leave out"
    )
    cutoff_group.add_argument(
        "--close", action="store_true", help="take all hits and close every session"
    )
    rollover_parser.add_argument("--window", **window_kwargs)

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "inbox", help="the folder in which log or feed files arrive"
    )
    stream_parser.add_argument(
        "folder", help="the folder of the job's tables and saved progress"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--window", type=_window, help="for session jobs, the window in seconds"
    )
    return parser


def _window(text: str) -> int:
    try:
        return SessionRule(window_s=int(text)).window_s
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected whole seconds from 0, got {text!r}"
        ) from None


def _cmd_report(options: argparse.Namespace) -> None:
    """Write the session report for access-log files."""
    option_names = ["rule", *REPORT_OPTION_HELP]
    kwargs = {name: getattr(options, name) for name in option_names}
    run_report(
        build_session(), options.log_path, options.output, options.window, **kwargs
    ).show()


def _cmd_list(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_catalog().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of tables."""
    job = get_catalog().get(options.job)
    if job is None:
        raise ValueError(f"there is no job {options.job!r}; see the list command")
    job_kwargs = _validate_job_kwargs(options.job, job, folder=options.folder)
    result = job(build_session(), options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _cmd_load(options: argparse.Namespace) -> None:
    """Load new log deliveries into the stored hit table."""
    spark = build_session()
    deliveries = read_table(spark, options.data_dir, "log_files")
    lines = read_table(spark, options.data_dir, "access_log")
    _print_commit_status(
        log_load.load_deliveries(Store(spark, options.store), deliveries, lines)
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge one delivery of collector rows into a stored table."""
    spark = build_session()
    store = Store(spark, options.store)
    name = options.delivery
    if options.table in SESSION_MERGE_JOBS:
        hits = read_hits(spark, options.data_dir, name)
        _print_commit_status(
            SESSION_MERGE_JOBS[options.table](store, name, hits, options.window)
        )
    else:
        _print_commit_status(
            distinct_hits.merge_delivery(
                store, name, read_feed(spark, options.data_dir, name)
            )
        )


def _cmd_rollover(options: argparse.Namespace) -> None:
    """Sessionize the days since the previous run, carrying open sessions over."""
    spark = build_session()
    hits = read_hits(spark, options.data_dir)
    _print_commit_status(
        rollover.sessionize_new_days(
            Store(spark, options.store), hits, options.until, options.window
        )
    )


def _cmd_stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job; without --every, process the available data and stop."""
    job_cls = STREAM_JOBS[options.job]
    job_kwargs = _validate_job_kwargs(options.job, job_cls, window_s=options.window)
    job = job_cls(build_session(), options.folder, **job_kwargs)
    if options.every:
        await_queries(
            job.start(job.read_inbox(options.inbox), processingTime=options.every)
        )
    else:
        job.catch_up(job.read_inbox(options.inbox))
        job.result().show(truncate=False)


def _validate_job_kwargs(
    name: str, job: Callable, **kwargs: object
) -> dict[str, object]:
    """Return the non-None kwargs, raising ``ValueError`` for any the job does not accept."""
    provided = {key: value for key, value in kwargs.items() if value is not None}
    if unknown := provided.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{name} takes no {', '.join(sorted(unknown))}")
    return provided


def _print_commit_status(committed: bool) -> None:
    print("committed" if committed else "nothing to do")
