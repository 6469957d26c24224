"""Test log validation and hit and request parsing. All lines, valid or malformed, are synthetic."""

from itertools import product

from footfall import check_lines, parse_hits, parse_requests
from footfall.plans.quality import audit_deliveries, validate_lines
from tests.builders import make_log_line, make_lines_df, collect_sorted, table

BASE_LINE = "2024-03-01T00:00:07.179575Z lb 192.0.2.1:4000 f3 f4 f5 f6 f7 f8 f9 f10 f11 /a f13 f14"
TOKENS = BASE_LINE.split()

EXPECTED_VERDICTS = {
    BASE_LINE: "ok",
    " ".join(TOKENS[:13]): "ok",
    "  \t".join(TOKENS) + " ": "ok",
    "\v".join(TOKENS): "ok",
    " ".join(TOKENS[:12]): "too_few_tokens",
    " ".join(TOKENS[:12]) + " ": "too_few_tokens",
    " ".join(TOKENS[:12]) + "\t": "too_few_tokens",
    "\N{NO-BREAK SPACE}".join(TOKENS): "too_few_tokens",
    "": "too_few_tokens",
    " " + BASE_LINE: "bad_timestamp",
    " " + " ".join(TOKENS[:12]): "bad_timestamp",
    BASE_LINE.replace("179575Z", "179Z"): "bad_timestamp",
    BASE_LINE.replace("03-01", "02-30"): "bad_timestamp",
    BASE_LINE.replace("03-01", "02-29"): "ok",
    BASE_LINE.replace("T00:00:07.179575", "T24:00:00.000000"): "bad_timestamp",
    BASE_LINE.replace("00:07.179575", "00:60.000000"): "bad_timestamp",
    BASE_LINE.replace("2024", "２０２４"): "bad_timestamp",
    BASE_LINE.replace("Z", "+00:00"): "bad_zone",
    BASE_LINE.replace("Z", ""): "bad_zone",
    BASE_LINE.replace("Z", "z"): "bad_zone",
    BASE_LINE.replace("5Z", "Z"): "bad_zone",
    BASE_LINE.replace("5Z", "xZjunk"): "ok",
    BASE_LINE.replace(":4000", ":PORT"): "ok",
    BASE_LINE.replace(":4000", ":80:"): "ok",
    BASE_LINE.replace("192.0.2.1", ""): "ok",
    BASE_LINE.replace(":4000", ":"): "bad_client",
    BASE_LINE.replace(":4000", ""): "bad_client",
    BASE_LINE.replace(":4000", "::80"): "bad_client",
    BASE_LINE.replace(":4000", ":80:\N{LINE SEPARATOR}"): "bad_client",
    BASE_LINE.replace("192.0.2.1", "2001:db8::1"): "bad_client",
}


def get_verdicts(spark, lines):
    return [
        verdict
        for _, verdict in collect_sorted(
            check_lines(make_lines_df(spark, lines)), "line_id", "verdict"
        )
    ]


def test_check_lines_assigns_first_matching_verdict(spark):
    assert (
        dict(zip(EXPECTED_VERDICTS, get_verdicts(spark, list(EXPECTED_VERDICTS))))
        == EXPECTED_VERDICTS
    )


def test_check_lines_requires_timestamp_and_client_in_expected_positions(spark):
    cases = list(product([0, 1, 5, 6, 7], [2, 3, 4, 9, 10], " \t"))
    lines = []
    for time_index, client_index, delimiter in cases:
        swaps = {0: time_index, time_index: 0, 2: client_index, client_index: 2}
        lines.append(
            delimiter.join(TOKENS[swaps.get(i, i)] for i in range(len(TOKENS)))
        )
    valid_cases = [
        case
        for case, verdict in zip(cases, get_verdicts(spark, lines))
        if verdict == "ok"
    ]
    assert valid_cases == [(0, 2, " "), (0, 2, "\t")]


def test_parse_hits_drops_port_and_sixth_fractional_digit_and_keeps_duplicates(spark):
    lines = [
        BASE_LINE,
        BASE_LINE,
        BASE_LINE.replace("5Z", "9Zjunk").replace("192.0.2.1", ""),
        "damaged",
    ]
    assert collect_sorted(
        parse_hits(make_lines_df(spark, lines)), "client", "ts", "uri"
    ) == [
        ("", 7.17957, "/a"),
        ("192.0.2.1", 7.17957, "/a"),
        ("192.0.2.1", 7.17957, "/a"),
    ]


def test_timestamp_in_local_dst_gap_is_parsed_as_utc(spark):
    dst_gap_s = 9 * 86_400 + 9_000
    assert collect_sorted(
        parse_hits(make_lines_df(spark, [make_log_line(seconds=dst_gap_s)])), "ts"
    ) == [(dst_gap_s,)]


def test_parse_requests_returns_typed_fields_and_nulls_for_unparseable_values(spark):
    lines = [
        make_log_line(agent='An \\"odd\\"  one'),
        make_log_line(status="-", latency="-1", agent="").replace(
            "CIPHER TLSv1.3", "- -"
        ),
        BASE_LINE,
    ]
    columns = [
        "backend_s",
        "status",
        "http_method",
        "user_agent",
        "tls_cipher",
        "tls_protocol",
    ]
    assert [
        row[1:]
        for row in collect_sorted(
            parse_requests(make_lines_df(spark, lines)), "line_id", *columns
        )
    ] == [
        (0.02, 200, "GET", 'An \\"odd\\"  one', "CIPHER", "TLSv1.3"),
        (None, None, "GET", "", None, None),
        (None, None, "f11", None, None, None),
    ]


def test_validation_quarantines_malformed_lines_unchanged_and_counts_verdicts(
    spark, tmp_path
):
    validate_lines(
        make_lines_df(spark, [BASE_LINE, " " + BASE_LINE, "", ""], file_id=0),
        str(tmp_path),
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (1, 0, " " + BASE_LINE, "bad_timestamp"),
        (2, 0, "", "too_few_tokens"),
        (3, 0, "", "too_few_tokens"),
    ]
    counts = dict(collect_sorted(spark.read.parquet(f"{tmp_path}/verdict_counts")))
    assert counts == {"ok": 1, "bad_timestamp": 1, "too_few_tokens": 2}


def test_audit_counts_bytes_and_includes_empty_deliveries(spark):
    deliveries_df = table(
        spark, "file_id long, file_name string", [(1, "a.log"), (2, "b.log")]
    )
    assert collect_sorted(
        audit_deliveries(
            make_lines_df(spark, [BASE_LINE, "", " \t", "é"]), deliveries_df
        )
    ) == [
        (1, "a.log", 4, 2, len(BASE_LINE) + 4, 1, 7.17957, 7.17957),
        (2, "b.log", 0, 0, 0, 0, None, None),
    ]
