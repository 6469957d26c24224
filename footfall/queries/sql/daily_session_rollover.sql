WITH hits AS (@feed_hits),
tagged AS (@anchored_hits)
SELECT
    client,
    make_timestamp(s) AS session_start,
    make_timestamp(s)::DATE AS session_date,
    make_timestamp(max(t)) AS session_end,
    count(*) AS hit_count,
    count(*) FILTER (make_timestamp(t)::DATE > make_timestamp(s)::DATE) AS hits_after_midnight
FROM tagged
GROUP BY client, s
