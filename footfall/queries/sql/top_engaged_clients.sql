WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT
    place, client, avg_duration_s,
    printf(
        'client: %s %.6f',
        client,
        (2 * total_duration_us + session_count) // (2 * session_count) / 1e6
    ) AS report_line
FROM (@tally)
WHERE place <= 20
