WITH hits AS (@log_hits),
tagged AS (@inactivity_hits),
sessions AS (@sessions)
SELECT 'SessionizedCounts' AS result_name, client, n::DOUBLE AS amount FROM sessions
UNION ALL SELECT 'EngagedClients', client, max(d) / 1e6 FROM sessions WHERE n > 1 GROUP BY client
UNION ALL SELECT 'AvgDuration', NULL, avg(d) / 1e6 FROM sessions WHERE n > 1
UNION ALL SELECT 'UniqueUrl', NULL, avg(distinct_urls) FROM sessions
