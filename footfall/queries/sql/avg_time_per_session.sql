WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT
    count(*) AS sessions,
    coalesce(sum(n), 0)::BIGINT AS hits,
    avg(d) / 1e6 AS seconds_per_session,
    sum(d) / sum(n) / 1e6 AS seconds_per_hit
FROM sessions
WHERE n > 1
