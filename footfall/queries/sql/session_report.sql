WITH hits AS (@log_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions),
summary AS (@summary)
SELECT
    'SessionizedCounts' AS result_name, client, n AS hit_count,
    NULL::DOUBLE AS avg_duration_s, NULL::VARCHAR AS summary_line
FROM sessions
UNION ALL SELECT 'EngagedClients', client, NULL, avg_duration_s, NULL FROM (@tally)
UNION ALL SELECT 'AvgDuration', NULL, NULL, NULL, duration_line FROM summary
UNION ALL SELECT 'UniqueUrl', NULL, NULL, NULL, url_line FROM summary
