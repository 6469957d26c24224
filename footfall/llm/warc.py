"""Write web pages as WARC 1.1 archives, and locate records in possibly corrupt archives."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import files

RECORDS_PER_FILE = 1000

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]+\r\n){1,100}\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_RECORD_ID_PATTERN = re.compile(rb"\nWARC-Record-ID:[ \t]*([^\r]*)", re.IGNORECASE)
_RECORD_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP_MAGIC)
_INFLATE_BYTES = 1 << 14


class Extent(NamedTuple):
    """A byte range in a file. ``record_id`` is None if it cannot be parsed as a record."""

    offset: int
    length: int
    record_id: str | None


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a resource record, without a shuffle.

    ``captured_at`` is an ISO timestamp, and ``output_dir`` must not exist. Null HTML is written as
    empty, and a null URL as ``about:blank``. Record ids are derived from the row's content, so
    duplicate rows share an id.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\r\n]", "")
    digest = F.md5(F.concat_ws(" ", "page_id", url, F.xxhash64(html)))
    record_id = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    header = F.format_string(
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        "WARC-Record-ID: <urn:uuid:%s>\r\n"
        "WARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        "Content-Length: %d\r\n\r\n",
        record_id,
        F.lit(captured_at),
        url,
        F.octet_length(html),
    )
    records = pages.select(F.concat(header, html))
    records.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, lineSep=_RECORD_TERMINATOR.decode()
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``input_dir`` recursively into rows of ``file`` (relative path) and ``content``.

    Each file is loaded whole into a single task's memory.
    """
    fs, path = files.get_fs_and_path(spark, input_dir)
    depth = fs.makeQualified(path).depth()
    prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/"
    archives = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return archives.select(
        F.regexp_replace("path", prefix_pattern, "").alias("file"), "content"
    )


def iter_extents(content: bytes) -> Iterator[Extent]:
    """Split an entire file into uncompressed records, gzip members and unreadable byte ranges.

    Parsing resumes at the next record after corrupt data, so the rest of the file is unaffected.
    """
    last_end = offset = 0
    while start_match := _RECORD_START_PATTERN.search(content, offset):
        offset = start_match.start()
        end, header = (
            _parse_gzip_member if start_match[0] == _GZIP_MAGIC else _parse_record
        )(content, offset)
        if end is None:
            offset += 1
            continue
        if last_end < offset:
            yield Extent(last_end, offset - last_end, None)
        id_match = _RECORD_ID_PATTERN.search(header)
        yield Extent(
            offset, end - offset, id_match and id_match[1].decode(errors="replace")
        )
        last_end = offset = end
    if last_end < len(content):
        yield Extent(last_end, len(content) - last_end, None)


def _parse_record(content: bytes, offset: int) -> tuple[int | None, bytes]:
    if (header := _HEADER_PATTERN.match(content, offset)) and (
        length := _CONTENT_LENGTH_PATTERN.search(header[0])
    ):
        end = header.end() + int(length[1])
        if content.startswith(_RECORD_TERMINATOR, end):
            return end + len(_RECORD_TERMINATOR), header[0]
    return None, b""


def _parse_gzip_member(content: bytes, offset: int) -> tuple[int | None, bytes]:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    first_chunk = b""
    while offset < len(content) and not decompressor.eof:
        chunk = content[offset : offset + _INFLATE_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            break
        first_chunk = first_chunk or decompressed
        offset = offset + len(chunk) - len(decompressor.unused_data)
    header = _HEADER_PATTERN.match(first_chunk)
    return (offset, header[0]) if decompressor.eof and header else (None, b"")
