WITH earlier AS (
    WITH hits AS (@feed_hits), tagged AS (@anchored_hits), sessions AS (@sessions) FROM (@tally)
),
later AS (
    WITH hits AS (@all_hits), tagged AS (@anchored_hits), sessions AS (@sessions) FROM (@tally)
)
SELECT
    client, later.session_count, later.total_duration_us, later.avg_duration_s,
    earlier.avg_duration_s AS previous_avg_s,
    client IN (SELECT client FROM (@all_hits) WHERE is_new) AS touched
FROM later LEFT JOIN earlier USING (client)
