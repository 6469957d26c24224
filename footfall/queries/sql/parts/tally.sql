-- Each client's multi-hit rows of "sessions", ranked by their mean duration.
SELECT
    client,
    count(*) AS session_count,
    sum(d)::BIGINT AS total_duration_us,
    sum(d) / count(*) / 1e6 AS avg_duration_s,
    row_number() OVER (ORDER BY sum(d) * 1000000000000000 // count(*) DESC, client) AS place
FROM sessions
WHERE n > 1
GROUP BY client
