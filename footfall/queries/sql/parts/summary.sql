-- The report's totals and lines over all of "sessions".
WITH totals AS (
    SELECT
        count(*) AS sessions,
        coalesce(sum(n), 0)::BIGINT AS hits,
        count(*) FILTER (n > 1) AS multi_hit_sessions,
        coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS multi_hit_hits,
        count(DISTINCT client) FILTER (n > 1) AS engaged_clients,
        coalesce(sum(d), 0) AS total_us,
        coalesce(sum(once_only), 0)::BIGINT AS once_only_urls
    FROM sessions
)
SELECT
    *,
    total_us / nullif(multi_hit_hits, 0) / 1e6 AS seconds_per_hit,
    (2 * total_us + multi_hit_hits) // nullif(2 * multi_hit_hits, 0) / 1e6 AS rounded_seconds,
    (20000 * once_only_urls + sessions) // nullif(2 * sessions, 0) / 1e4 AS rounded_urls,
    coalesce(printf('%.6f seconds', rounded_seconds), 'Not enough data') AS duration_line,
    coalesce(
        printf('%d %d => avg unique per session %.4f', once_only_urls, sessions, rounded_urls),
        'Not enough data'
    ) AS url_line
FROM totals
