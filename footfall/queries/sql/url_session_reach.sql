WITH hits AS (@feed_hits),
tagged AS (@anchored_hits)
SELECT
    uri,
    count(*) AS hits,
    count(DISTINCT (client, s)) AS sessions,
    count(*) FILTER (visits = 1) AS once_only_sessions,
    count(DISTINCT client) AS client_count
FROM (SELECT *, count(*) OVER (PARTITION BY client, s, uri) AS visits FROM tagged)
GROUP BY uri
