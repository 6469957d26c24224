"""Test WARC archives and fixity audits using synthetic pages and injected corruption."""

import gzip
import random
from itertools import accumulate

from footfall.llm import fixity, warc
from tests.builders import collect_sorted, table


def record(record_id: int, body: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:{record_id}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORDS = [
    record(record_id, random.Random(record_id).randbytes(50_000))
    for record_id in range(100)
]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
ARCHIVE = b"".join(RECORDS)


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def make_replicas(spark, **files_by_replica):
    schema = "file string, content binary"
    return {
        name: table(spark, schema, list(files)).coalesce(1)
        for name, files in files_by_replica.items()
    }


def test_pages_round_trip_through_archives(spark, tmp_path):
    nested_record = record(7, b"inner").decode()
    bodies = [
        "<p>é</p>",
        "<p>é</p>",
        None,
        "",
        nested_record,
        "\r\n\r\n",
        "x" * 3_000_000,
    ]
    urls = [
        "http://a.example/",
        "http://a.example/",
        None,
        "http://b\r\nContent-Length: 1",
    ]
    rows = [(None, url, body) for url, body in zip([*urls, "c", "d", "e"], bodies)]
    pages = table(spark, "page_id long, url string, html string", rows).coalesce(1)
    warc.write_archives(
        pages, f"{tmp_path}/crawl/1", "2024-03-01T00:00:00Z", records_per_file=3
    )

    archives = collect_sorted(warc.read_archives(spark, f"{tmp_path}/crawl"))
    assert [name[:7] for name, _ in archives] == ["1/part-"] * 3
    assert [
        content[offset : offset + size - 4].partition(b"\r\n\r\n")[2].decode()
        for _, content in archives
        for offset, size, _ in warc.iter_extents(content)
    ] == [body or "" for body in bodies]


def test_audit_locates_record_for_each_corruption_type(spark):
    gzip_members = [gzip.compress(content) for content in RECORDS[:3]]
    intact_files = {
        "big": ARCHIVE,
        "zipped": b"".join(gzip_members),
        "small": RECORDS[0],
    }
    # Flip one bit in a page body and one in a Content-Length value.
    corrupted_archive = flip_bit(flip_bit(ARCHIVE, OFFSETS[90] + 999), OFFSETS[20] + 54)
    corrupted_replicas = {
        "a": {**intact_files, "big": corrupted_archive, "stray": b"notes"}.items(),
        "b": {
            **intact_files,
            "zipped": flip_bit(intact_files["zipped"], len(gzip_members[0]) + 99),
        }.items(),
        "c": {**intact_files, "big": ARCHIVE[: OFFSETS[98] + 5], "small": None}.items(),
    }
    assert collect_sorted(
        fixity.audit_replicas(make_replicas(spark, **corrupted_replicas)).drop("length")
    ) == [
        ("a", "big", OFFSETS[20], "<urn:20>", "altered", "b"),
        ("a", "big", OFFSETS[90], "<urn:90>", "altered", "b"),
        ("a", "stray", 0, None, "unexpected", None),
        ("b", "zipped", len(gzip_members[0]), "<urn:1>", "altered", "a"),
        ("c", "big", OFFSETS[98], "<urn:98>", "altered", "a"),
        ("c", "big", OFFSETS[99], "<urn:99>", "missing", "a"),
        ("c", "small", 0, "<urn:0>", "missing", "a"),
    ]


def test_audit_traverses_only_mismatched_branches(spark):
    replicas = make_replicas(
        spark, a=[("big", ARCHIVE)], b=[("big", flip_bit(ARCHIVE, 999))]
    )
    *upper_levels, leaves = fixity.build_merkle_trees(replicas)
    # Leaves present in only one replica would be reported if the audit visited them.
    pruned_leaves = leaves.filter("replica = 'a' OR offset < 65536")
    findings = fixity.locate_corruption([*upper_levels, pruned_leaves], list(replicas))
    assert collect_sorted(findings, "replica", "offset", "finding") == [
        (name, 0, "disputed") for name in "ab"
    ]


def test_equal_or_empty_replicas_have_no_findings(spark):
    files = [(None, RECORDS[0]), ("other", RECORDS[1])]
    assert (
        collect_sorted(
            fixity.audit_replicas(
                make_replicas(spark, a=files, b=[*files[::-1], files[0], ("", b"")])
            )
        )
        == []
    )
    assert collect_sorted(fixity.audit_replicas(make_replicas(spark, a=[], b=[]))) == []
