SELECT
    client, row_number() OVER w AS hit_no, make_timestamp(t) AS ts, uri, t - lag(t) OVER w AS gap_us
FROM (@feed_hits)
WINDOW w AS (PARTITION BY client ORDER BY t, uri)
