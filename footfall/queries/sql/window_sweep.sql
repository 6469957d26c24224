WITH windows AS (SELECT unnest([0, 60, 300, 900, 1800, 3600, 86400]) AS window_s),
hits AS (
    SELECT
        client, t, uri,
        window_s || ' ' || client AS visitor,
        window_s * 1000000::BIGINT AS window_us
    FROM (@feed_hits), windows
),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT
    window_s,
    count(n) AS sessions,
    count(*) FILTER (n > 1) AS multi_hit_sessions,
    sum(d) / sum(n) FILTER (n > 1) / 1e6 AS seconds_per_hit,
    avg(once_only) AS avg_once_only_urls
FROM windows LEFT JOIN sessions ON window_s = split_part(visitor, ' ', 1)::INT
GROUP BY window_s
