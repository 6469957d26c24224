"""Builders for small test inputs. All addresses, URLs and log lines are synthetic."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.tables import HIT_FEED_SCHEMA

BASE_TIME = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DAY = 86_400
SHOP = "https://shop.example.com:443"


def timestamp_at(seconds: float | None) -> dt.datetime | None:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return None if seconds is None else BASE_TIME + dt.timedelta(seconds=seconds)


def date_at(day_offset: int) -> dt.date:
    return timestamp_at(day_offset * DAY).date()


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def hits(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a hits DataFrame from (client, seconds) or (client, seconds, uri) tuples."""
    records = [
        (row[0], timestamp_at(row[1]), row[2] if len(row) > 2 else "/") for row in rows
    ]
    return table(spark, "client string, ts timestamp, uri string", records)


def make_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a collector feed DataFrame from (client, seconds, uri, arrival seconds) tuples."""
    records = [
        (client, timestamp_at(time), uri, timestamp_at(arrival))
        for client, time, uri, arrival in rows
    ]
    return table(spark, HIT_FEED_SCHEMA, records)


def make_log_line(
    client: str = "192.0.2.1",
    seconds: float = 0,
    uri: str = "/",
    status: str = "200",
    latency: str = "0.020000",
    agent: str = "Test Agent/1.0",
    method: str = "GET",
    backend: str = "10.0.0.1:80",
) -> str:
    return (
        f"{timestamp_at(seconds):%Y-%m-%dT%H:%M:%S.%f}Z edge {client}:4000 {backend} 0.00003 {latency}"
        f' 0.00004 {status} {status} 0 512 "{method} {uri} HTTP/1.1" "{agent}" CIPHER TLSv1.3'
    )


def make_lines_df(spark: SparkSession, lines: list[str], file_id: int = 1) -> DataFrame:
    rows = [(file_id * 100_000 + i, file_id, line) for i, line in enumerate(lines)]
    return table(spark, "line_id long, file_id long, raw_line string", rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort rows, nulls first, with timestamps as seconds after ``BASE_TIME``."""
    return sorted(
        collect_in_order(df, *columns),
        key=lambda row: [(item is not None, item) for item in row],
    )


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, dt.datetime):
        return (
            value.replace(tzinfo=value.tzinfo or dt.timezone.utc) - BASE_TIME
        ).total_seconds()
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value
