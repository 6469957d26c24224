"""Sample tables with edge-case rows added. The rows, including malformed log lines, are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.tables import SCHEMAS
from tests.builders import DAY, SHOP, timestamp_at, make_log_line

CLIENTS = [
    "192.0.2.1",
    "192.0.2.1 ",
    "192.0.02.7",
    "",
    "unknown",
    "2001:db8::1",
    "～",
    "😀",
]
PATHS = [
    "/",
    "/?vid=",
    "/item/a",
    "/item/a#reviews?x",
    "/item/b?vid=t1&vid=t2",
    "/item/c?utm_source=mail",
    "/item/d?old_utm_source=ad&utm_source=ad#x",
    "/item/basket",
    "/ITEM/a",
    "/item/～",
    "/item/😀",
    "/basket",
    "/basket?utm_source=&utm_source=late",
    "/basket/",
    "/checkout?stage=1",
    "/order/done",
    "/order/done?utm_source=last",
]
URIS = [SHOP + path for path in PATHS] + ["", "-", "?", "#"]
LAGS = [0, 1, 1, 1, 2, 40, 1_800, 3_600, 3_600.000001, -3_600, -3_600.000001, 3 * DAY]
EXTREME_TIMESTAMPS = [
    bound.replace(tzinfo=dt.timezone.utc)
    for bound in (dt.datetime.min, dt.datetime.max)
]

LINE_CORRUPTIONS = [
    lambda line: "",
    lambda line: " \t",
    lambda line: " " + line,
    lambda line: line + "  ",
    lambda line: line.replace(" ", "\t"),
    lambda line: line.replace(" ", "\v\f", 3),
    lambda line: line.replace(" ", "\N{NO-BREAK SPACE}"),
    lambda line: " ".join(line.split()[:13]),
    lambda line: " ".join(line.split()[:12]) + " ",
    lambda line: line[:25] + "😀Zjunk" + line[27:],
    lambda line: line[:26] + line[27:],
    lambda line: "2024-02-30" + line[10:],
    lambda line: "0001-01-01T00:00:00" + line[19:],
    lambda line: "9999-12-31T23:59:59" + line[19:],
    lambda line: line[:11] + "24" + line[13:],
    lambda line: line[:17] + "60" + line[19:],
    lambda line: line.replace(":4000", ":80::"),
    lambda line: line.replace(":4000", ":"),
    lambda line: line.replace(" 512 ", f" {'9' * 13} "),
    lambda line: line.replace(" 512 ", f" {'9' * 19} "),
    lambda line: line.replace(" 512 ", " 512  "),
    lambda line: line.replace("10.0.0.1:80 0.00003", "- -1"),
    lambda line: line.replace("CIPHER TLSv1.3", "-"),
    lambda line: line.rpartition('"')[0],
]


def write(source: Path, target: Path) -> str:
    """Copy the tables from ``source`` to ``target``, appending edge-case rows."""
    rng = random.Random(7)
    extra_rows = {
        "page_hits": _random_feed_rows(rng, 900),
        "new_hits": _random_feed_rows(rng, 150),
        "access_log": _random_log_rows(rng, 700),
        "log_files": [
            (1, "odd.log", "odd", timestamp_at(DAY)),
            (2, "odd.log", "odd", timestamp_at(DAY)),
            (3, "odd.log.gz", "odd-too", timestamp_at(0)),
            (4, "odd.log.gz", "odd-too", timestamp_at(9 * DAY)),
        ],
        "client_labels": [
            ("", True, timestamp_at(11 * DAY)),
            ("", False, timestamp_at(11 * DAY)),
            ("x", None, timestamp_at(0)),
        ],
        "events": _random_event_rows(rng, 200),
    }
    for name in SCHEMAS:
        source_table = pq.read_table(source / f"{name}.parquet")
        records = [
            dict(zip(source_table.column_names, row)) for row in extra_rows[name]
        ]
        combined = pa.concat_tables(
            [source_table, pa.Table.from_pylist(records, source_table.schema)]
        )
        pq.write_table(combined, target / f"{name}.parquet")
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    """Write empty tables to ``target`` using the schemas from ``source``."""
    for name in SCHEMAS:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return str(target)


def _random_seconds(rng: random.Random, epsilon: float) -> float:
    """Sample a time offset from a coarse grid, so ties and exact boundary values are common.

    Offsets cluster around midnight, a daylight-saving transition, and the Unix epoch.
    """
    centre = rng.choice(
        [7 * DAY, 7 * DAY, 9 * DAY + 25_200, -timestamp_at(0).timestamp(), 0]
    )
    return (
        centre
        + 150 * rng.randint(-14, 14)
        + rng.choice([0, 0, 0, epsilon, -epsilon, 60])
    )


def _random_feed_rows(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        time = _random_seconds(rng, 1e-6)
        client = rng.choice(CLIENTS[:1] * 8 + CLIENTS + [None])
        event_time = None if rng.random() < 0.02 else time
        uri = rng.choice(URIS + [None])
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(
                (
                    client,
                    timestamp_at(event_time),
                    uri,
                    timestamp_at(time + rng.choice(LAGS)),
                )
            )
    rows += [
        (CLIENTS[0], time, SHOP + "/basket", timestamp_at(DAY))
        for time in EXTREME_TIMESTAMPS
    ]
    linked_hosts = rng.sample(range(200), 20)
    for i, host in enumerate(linked_hosts):
        time = timestamp_at(100 * i)
        for visitor_id in (i, i + 1):
            rows.append((f"198.18.0.{host}", time, f"{SHOP}/?vid=c{visitor_id}", time))
    return rows


def _random_log_rows(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for i in range(count):
        line = make_log_line(
            client=rng.choice(CLIENTS[:1] * 8 + CLIENTS),
            seconds=_random_seconds(rng, 1e-5),
            uri=rng.choice(URIS),
            status=rng.choice(["200", "200", "200", "404", "503", "5000", "-"]),
            latency=rng.choice(
                ["0", "0.01", "0.5", "12", "1.", ".5", "-1", "NaN", "1e3"]
            ),
            agent=rng.choice(["Agent/1", "Agent/1", "", "-", 'An \\"odd\\"  one']),
        )
        if i % 4 == 0:
            line = LINE_CORRUPTIONS[i // 4 % len(LINE_CORRUPTIONS)](line)
        rows.append((-i - 1, rng.choice([1, 2, 2, 3, 99]), line))
    return rows


def _random_event_rows(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        time = 9 * DAY + 9_000 + rng.randint(-6, 6) * DAY / 2 + rng.choice([0, 0, 1e-6])
        naive_ts = rng.choice([timestamp_at(time).replace(tzinfo=None)] * 9 + [None])
        user_id = rng.choice([-1, -2, -3, None])
        rows.append((0, naive_ts, user_id, rng.choice([*"abcA", None])))
    return rows
