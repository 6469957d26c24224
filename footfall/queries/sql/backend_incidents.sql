WITH requests AS (
    SELECT tokens[4] AS backend, time_bucket(INTERVAL 15 MINUTE, make_timestamp(t)) AS period, *
    FROM (@log_hits)
    WHERE backend <> '-'
),
periods AS (
    SELECT backend, period, count(*) AS hits, count(*) FILTER (failed) AS errors
    FROM requests
    GROUP BY backend, period
),
compared AS (
    SELECT
        *,
        sum(hits) OVER (PARTITION BY period) - hits AS peer_hits,
        sum(errors) OVER (PARTITION BY period) - errors AS peer_errors,
        coalesce(
            (SELECT sum(errors) / sum(hits) FROM periods WHERE backend <> own.backend),
            (SELECT sum(errors) / sum(hits) FROM periods)
        ) AS long_run
    FROM periods AS own
),
rated AS (
    SELECT *, greatest(
        peer_errors / nullif(peer_hits, 0), (peer_errors + 200 * long_run) / (peer_hits + 200)
    ) AS rate
    FROM compared
),
bad AS (
    SELECT backend, period, period - lag(period) OVER (PARTITION BY backend ORDER BY period) AS pause
    FROM rated
    WHERE errors >= 3
        AND errors * (1 - rate) >= 3 * rate * (hits - errors)
        AND errors > hits * rate + 5 * sqrt(hits * rate * (1 - rate))
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER w AS incident_no
    FROM bad
    WINDOW w AS (PARTITION BY backend ORDER BY period)
)
SELECT
    backend,
    min(period) AS incident_start,
    max(period) + INTERVAL 15 MINUTE AS incident_end,
    count(*) AS hits,
    count(*) FILTER (failed) AS server_errors,
    count(DISTINCT client) FILTER (failed) AS affected_clients
FROM requests JOIN numbered USING (backend, period)
GROUP BY backend, incident_no
