WITH hits AS (@feed_hits),
tagged AS (@anchored_hits)
SELECT
    client,
    make_timestamp(s) AS session_start,
    count(*) AS hit_count,
    list({'ts': make_timestamp(t), 'uri': uri} ORDER BY t, uri) AS hits
FROM tagged
GROUP BY client, s
