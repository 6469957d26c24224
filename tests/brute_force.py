"""Brute-force reference implementations of the session rules, for comparison on small inputs."""

from __future__ import annotations

from collections import defaultdict


def anchored(times: list[float], window: float) -> list[list[float]]:
    sessions, remaining = [], sorted(times)
    while remaining:
        sessions.append([time for time in remaining if time - remaining[0] <= window])
        remaining = remaining[len(sessions[-1]) :]
    return sessions


def inactivity(times: list[float], window: float) -> list[list[float]]:
    ordered = sorted(times)
    boundaries = [
        i for i in range(1, len(ordered)) if ordered[i] - ordered[i - 1] > window
    ]
    return [
        ordered[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(ordered)])
    ]


def sessions(
    hits: list[tuple], window: float = 900, kind: str = "anchored"
) -> list[tuple]:
    """Sessionize (client, time, ...) rows into sorted (client, start, end, hit count) tuples."""
    times_by_client = defaultdict(list)
    for client, time, *_ in hits:
        times_by_client[client].append(time)
    sessionize = anchored if kind == "anchored" else inactivity
    return sorted(
        (client, session[0], session[-1], len(session))
        for client, times in times_by_client.items()
        for session in sessionize(times, window)
    )
