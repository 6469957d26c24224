WITH requests AS (
    SELECT
        failed,
        tokens[4] AS backend,
        date_trunc('hour', make_timestamp(t)) AS hour_start,
        CASE WHEN regexp_full_match(tokens[11], '\d{1,12}') THEN tokens[11]::BIGINT END AS sent,
        CASE WHEN regexp_full_match(tokens[6], '\d+(\.\d+)?') THEN tokens[6]::DOUBLE END AS latency
    FROM (@log_hits)
)
SELECT
    backend, hour_start,
    count(*) AS hits,
    count(*) FILTER (failed) AS server_errors,
    coalesce(sum(sent), 0)::BIGINT AS sent_bytes,
    list(latency ORDER BY latency NULLS LAST)[(95 * count(latency) + 99) // 100] AS p95_latency_s
FROM requests
GROUP BY backend, hour_start
