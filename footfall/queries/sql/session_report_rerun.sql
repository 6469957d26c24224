WITH hits AS (SELECT * REPLACE (1800000000 AS window_us) FROM (@log_hits)),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT sessions, hits, engaged_clients, rounded_seconds AS seconds_per_hit, once_only_urls
FROM (@summary)
