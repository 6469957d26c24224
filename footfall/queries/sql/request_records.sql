WITH typed AS (
    SELECT
        *,
        [CASE WHEN regexp_full_match(x, '\d+(\.\d+)?') THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN tokens[5:7]] AS timings,
        [CASE WHEN regexp_full_match(x, '\d{1,18}') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN tokens[8:11]] AS numbers,
        CASE WHEN len(quoted) > 4 THEN regexp_extract_all(quoted[-1], '[^ \t-\r]+') END AS tls
    FROM (@log_hits)
)
SELECT
    line_id, make_timestamp(t) AS ts, client, uri,
    tokens[2] AS balancer,
    nullif(tokens[4], '-') AS backend,
    timings[1] AS request_s,
    timings[2] AS backend_s,
    timings[3] AS response_s,
    numbers[1] AS status,
    numbers[2] AS backend_status,
    numbers[3] AS received_bytes,
    numbers[4] AS sent_bytes,
    regexp_replace(tokens[12], '^"', '') AS http_method,
    user_agent,
    nullif(tls[1], '-') AS tls_cipher,
    nullif(tls[2], '-') AS tls_protocol
FROM typed
