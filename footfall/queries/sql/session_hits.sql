WITH hits AS (@feed_hits),
tagged AS (@anchored_hits)
SELECT
    client,
    make_timestamp(s) AS session_start,
    row_number() OVER (PARTITION BY client, s ORDER BY t, uri) AS hit_no,
    dense_rank() OVER (PARTITION BY client ORDER BY s) AS session_no,
    make_timestamp(t) AS ts,
    uri,
    t - s AS offset_us
FROM tagged
