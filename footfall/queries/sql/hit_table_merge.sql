SELECT
    client, make_timestamp(t) AS ts, uri,
    count(*) AS copies,
    make_timestamp(min(received)) AS first_received_at,
    make_timestamp(max(received)) AS last_received_at
FROM (@all_hits)
GROUP BY client, t, uri
