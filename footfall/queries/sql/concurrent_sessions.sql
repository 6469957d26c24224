WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions),
open_in AS (
    SELECT session_start, session_end, unnest(
        generate_series(date_trunc('minute', session_start), session_end, INTERVAL 1 MINUTE)
    ) AS minute_start
    FROM sessions
),
moments AS (
    SELECT DISTINCT minute_start, greatest(minute_start, session_start) AS moment FROM open_in
),
crowds AS (
    SELECT minute_start, count(*) AS crowd
    FROM moments JOIN open_in USING (minute_start)
    WHERE moment BETWEEN session_start AND session_end
    GROUP BY minute_start, moment
)
SELECT
    minute_start,
    count(*) FILTER (session_start >= minute_start) AS started,
    count(*) AS active_sessions,
    (SELECT max(crowd) FROM crowds c WHERE c.minute_start = o.minute_start) AS peak_sessions
FROM open_in o
GROUP BY minute_start
