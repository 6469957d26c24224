"""Test the session report and CLI end to end, from synthetic log files to written outputs."""

import gzip
from contextlib import closing
from pathlib import Path

import pytest

from footfall import (
    INACTIVITY,
    Report,
    ReportOptions,
    SessionRule,
    read_log,
    run_report,
)
from footfall.cli import main
from footfall.plans import report
from footfall.plans.report import (
    AVG_DURATION,
    CONVENTIONAL_OPTIONS,
    ENGAGED_CLIENTS,
    SESSIONIZED_COUNTS,
    UNIQUE_URL,
)
from footfall.queries.reports import session_report_rerun
from footfall.sources.log_files import read_deliveries, write_deliveries, write_log
from tests.builders import (
    make_log_line,
    make_lines_df,
    collect_sorted,
    collect_in_order,
    table,
)

# Ten hits chosen so that each report definition gives a different result from its alternative.
VISITS = [
    ("A", 0, "/a"),
    ("A", 600, "/a"),
    ("A", 900, "/b"),
    ("A", 1_200, "/c"),
    ("A", 1_500, "/e"),
    ("A", 1_800, "/d"),
    ("A", 5_000, "/a"),
    ("B", 100, "/a"),
    ("B", 900, "/a"),
    ("C", 50, "/z"),
]


@pytest.fixture
def log_folder(tmp_path):
    lines = [make_log_line(*visit) for visit in VISITS] + ["", "damaged"]
    (tmp_path / "logs/older").mkdir(parents=True)
    (tmp_path / "logs/one.log").write_text("\n".join(lines[::2]))
    compressed = gzip.compress("\r\n".join(lines[1::2]).encode())
    (tmp_path / "logs/older/two.log.gz").write_bytes(compressed)
    return str(tmp_path / "logs")


def read_summary_lines(folder):
    return [(folder / name).read_text() for name in (AVG_DURATION, UNIQUE_URL)]


def test_cli_writes_and_prints_default_report(spark, log_folder, tmp_path, capsys):
    output = tmp_path / "new/report"
    assert main(["report", log_folder, str(output)]) == 0
    assert read_summary_lines(output) == [
        "287.500000 seconds\n",
        "6 5 => avg unique per session 1.2000\n",
    ]
    saved_report = Report(spark, str(output))
    assert collect_in_order(saved_report.table(ENGAGED_CLIENTS)) == [
        ("B", 800, 1),
        ("A", 750, 2),
    ]
    assert collect_sorted(saved_report.table(SESSIONIZED_COUNTS)) == [
        ("A", 0, 3),
        ("A", 1_200, 3),
        ("A", 5_000, 1),
        ("B", 100, 2),
        ("C", 50, 1),
    ]
    stdout = capsys.readouterr().out
    assert "avg_duration_s" in stdout and "hit_count" in stdout


def test_report_with_conventional_options(spark, log_folder, tmp_path):
    saved_report = run_report(
        spark, log_folder, f"{tmp_path}/out", rule=INACTIVITY, **CONVENTIONAL_OPTIONS
    )
    assert read_summary_lines(tmp_path / "out") == [
        "1300.000000 seconds\n",
        "8 4 => avg unique per session 2.0000\n",
    ]
    assert collect_in_order(saved_report.table(ENGAGED_CLIENTS)) == [
        ("A", 1_800, 1),
        ("B", 800, 2),
    ]


@pytest.mark.parametrize(
    ("visits", "expected"),
    [
        ([], ["Not enough data\n", "Not enough data\n"]),
        (
            [("A", 0, "/")],
            ["Not enough data\n", "1 1 => avg unique per session 1.0000\n"],
        ),
        (
            [("A", 28.033793, "/a"), ("A", 28.059081, "/b")]
            + [(i, 9, "/") for i in range(18)],
            ["0.012645 seconds\n", "20 19 => avg unique per session 1.0526\n"],
        ),
    ],
)
def test_summaries_handle_no_sessions_one_session_and_one_duration(
    spark, tmp_path, visits, expected
):
    lines_df = make_lines_df(
        spark, [make_log_line(*visit) for visit in visits] + ["damaged"]
    )
    report.write_report(lines_df, str(tmp_path), outputs=[AVG_DURATION, UNIQUE_URL])
    assert read_summary_lines(tmp_path) == expected


def test_stale_outputs_after_interrupted_run_are_rejected_and_replaced_on_rerun(
    spark, log_folder, tmp_path
):
    output = str(tmp_path / "out")
    saved_report = run_report(spark, log_folder, output)
    zero_window_options = ReportOptions(SessionRule(window_s=0))
    with closing(
        report.iter_report_steps(
            read_log(spark, log_folder), output, zero_window_options
        )
    ) as steps:
        assert next(steps) == SESSIONIZED_COUNTS
    assert saved_report.table(SESSIONIZED_COUNTS).count() == 10
    with pytest.raises(FileNotFoundError):
        saved_report.table(ENGAGED_CLIENTS)

    run_report(spark, log_folder, output, window_s=1_800)
    assert collect_sorted(saved_report.figures()) == [(4, 10, 2, 325.0, 6)]


def test_rerun_job_reuses_cached_hits_and_unpersists_them(spark, tmp_path, monkeypatch):
    original_parse = report.parse_hits
    parsed_dfs = []
    was_cached = []

    def spy_parse_hits(lines_df):
        parsed_dfs.append(original_parse(lines_df))
        was_cached.append(parsed_dfs[-1].storageLevel.useDisk)
        return parsed_dfs[-1]

    monkeypatch.setattr(report, "parse_hits", spy_parse_hits)
    archive_df = make_lines_df(spark, [make_log_line(*visit) for visit in VISITS])
    archive_df.write.parquet(f"{tmp_path}/access_log.parquet")
    assert collect_sorted(session_report_rerun(spark, str(tmp_path))) == [
        (4, 10, 2, 325.0, 6)
    ]
    assert was_cached[-2:] == [True, True]
    assert not any(hits_df.storageLevel.useDisk for hits_df in parsed_dfs)


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([], (0, 0, 0, None, 0)),
        (
            [
                None,
                "",
                "damaged",
                make_log_line("A"),
                make_log_line("A"),
                make_log_line("B"),
            ],
            (2, 3, 1, 0.0, 1),
        ),
    ],
)
def test_rerun_job_handles_empty_malformed_and_duplicate_input(
    spark, tmp_path, texts, expected
):
    make_lines_df(spark, texts).write.parquet(f"{tmp_path}/access_log.parquet")
    assert collect_sorted(session_report_rerun(spark, str(tmp_path))) == [expected]


def test_report_rereads_log_after_parse_cache_is_released(spark, log_folder, tmp_path):
    output = str(tmp_path / "out")
    with report.parsed_once(read_log(spark, log_folder)):
        assert run_report(spark, log_folder, output).record()["totals"]["hits"] == 10
    Path(log_folder, "late.log").write_text(make_log_line("D"))
    assert run_report(spark, log_folder, output).record()["totals"]["hits"] == 11


def test_invalid_arguments_are_rejected_before_writing_output(
    spark, log_folder, tmp_path
):
    output = tmp_path / "out"
    assert main(["report", log_folder + "/missing", str(output)]) == 2
    for window in (-5, 1.5):
        with pytest.raises(SystemExit, match="2"):
            main(["report", log_folder, str(output), str(window)])
        with pytest.raises(ValueError, match="whole seconds"):
            run_report(spark, log_folder, str(output), window)
    with pytest.raises(ValueError, match="mean, longest"):
        run_report(spark, log_folder, str(output), engagement="median")
    assert not output.exists()
    assert main(["report", log_folder, f"file://{log_folder}/older/../report"]) == 2


def test_archived_lines_round_trip_through_plain_and_gzip_files(spark, tmp_path):
    lines = [
        "",
        " lead",
        "trail\t",
        'a "quoted", é',
        "\N{LINE SEPARATOR}\v",
        "twice",
        "twice",
    ]
    rows = [
        (file_id, name, line)
        for file_id, name in enumerate(["a.log", "b.log.gz"])
        for line in lines
    ]
    archive_df = table(spark, "file_id long, file_name string, raw_line string", rows)

    write_log(archive_df, f"{tmp_path}/log")
    assert collect_sorted(read_log(spark, f"{tmp_path}/log")) == collect_sorted(
        archive_df, "raw_line"
    )
    assert collect_sorted(read_log(spark, f"{tmp_path}/log/*.gz")) == sorted(
        (line,) for line in lines
    )

    write_deliveries(archive_df, f"{tmp_path}/apart")
    assert collect_sorted(
        read_deliveries(spark, f"{tmp_path}/apart")
    ) == collect_sorted(archive_df, "raw_line", "file_id")
    assert {path.parent.name for path in tmp_path.glob("apart/*/*.gz")} == {"file_id=1"}
