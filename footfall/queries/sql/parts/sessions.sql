-- One row per session of "tagged": start s, end e, duration d, n hits and its URL counts.
SELECT
    visitor, s,
    min(client) AS client,
    max(t) AS e,
    e - s AS d,
    count(*) AS n,
    count(uri) FILTER (visits = 1) AS once_only,
    count(DISTINCT uri) AS distinct_urls,
    make_timestamp(s) AS session_start,
    make_timestamp(e) AS session_end,
    make_timestamp(s)::DATE AS session_date
FROM (SELECT *, count(*) OVER (PARTITION BY visitor, s, uri) AS visits FROM tagged)
GROUP BY visitor, s
