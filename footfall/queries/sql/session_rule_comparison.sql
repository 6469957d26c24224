WITH anchored AS (
    WITH hits AS (@feed_hits) SELECT * RENAME (s AS anchor) FROM (@anchored_hits)
),
hits AS (FROM anchored),
visits AS (
    SELECT *, count(DISTINCT anchor) OVER (PARTITION BY client, s) AS anchors
    FROM (@inactivity_hits)
)
SELECT
    client,
    count(*) AS hit_count,
    count(DISTINCT anchor) AS anchored_sessions,
    count(DISTINCT s) AS inactivity_sessions,
    count(DISTINCT time_bucket(INTERVAL 15 MINUTE, make_timestamp(t))) AS clock_sessions,
    count(DISTINCT s) FILTER (anchors > 1) AS split_visits
FROM visits
GROUP BY client
