WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions),
members AS (
    SELECT client, n, d, unnest(CASE
        WHEN regexp_full_match(client, '\d{1,3}(\.\d{1,3}){3}') THEN [
            regexp_replace(client, '(\.\d+){1}$', '.0/24'),
            regexp_replace(client, '(\.\d+){2}$', '.0.0/16'),
            regexp_replace(client, '(\.\d+){3}$', '.0.0.0/8'),
            'all'
        ]
        ELSE ['other', 'all']
    END) AS network
    FROM sessions
)
SELECT
    network,
    count(DISTINCT client) AS client_count,
    count(*) AS sessions,
    sum(n)::BIGINT AS hits,
    avg(d) FILTER (n > 1) / 1e6 AS avg_duration_s
FROM members
GROUP BY network
