WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions),
sorted AS (
    SELECT
        coalesce(hour(session_start), -1)::INT AS start_hour,
        count(*) AS size,
        list(d ORDER BY d) AS durations,
        list(n ORDER BY n) AS counts
    FROM sessions
    WHERE n > 1
    GROUP BY ROLLUP (hour(session_start))
)
SELECT
    start_hour,
    size AS sessions,
    durations[(50 * size + 99) // 100] AS p50_us,
    durations[(90 * size + 99) // 100] AS p90_us,
    durations[(99 * size + 99) // 100] AS p99_us,
    counts[(50 * size + 99) // 100] AS p50_hits,
    counts[(99 * size + 99) // 100] AS p99_hits
FROM sorted
WHERE size > 0
