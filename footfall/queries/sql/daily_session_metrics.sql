WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT
    session_date,
    count(*) AS sessions,
    sum(n)::BIGINT AS hits,
    count(DISTINCT client) AS client_count,
    count(*) FILTER (session_no = 1) AS new_clients,
    avg((n = 1)::INT) AS bounce_rate,
    avg(d) FILTER (n > 1) / 1e6 AS avg_duration_s,
    avg(once_only) AS avg_once_only_urls
FROM (SELECT *, row_number() OVER (PARTITION BY client ORDER BY s) AS session_no FROM sessions)
GROUP BY session_date
