WITH kept AS (
    WITH hits AS (@feed_hits), tagged AS (@anchored_hits), sessions AS (@sessions)
    SELECT 'kept' AS repeats, * FROM (@summary)
),
removed AS (
    WITH hits AS (SELECT DISTINCT client, t, uri, visitor, window_us FROM (@feed_hits)),
    tagged AS (@anchored_hits),
    sessions AS (@sessions)
    SELECT 'removed' AS repeats, * FROM (@summary)
)
SELECT repeats, hits, sessions, multi_hit_sessions, engaged_clients, once_only_urls, seconds_per_hit
FROM (FROM kept UNION ALL FROM removed)
