-- The complete rows of both collector deliveries, set up for 15-minute sessions per client.
SELECT
    client, uri, is_new,
    epoch_us(ts) AS t,
    epoch_us(received_at) AS received,
    regexp_extract(uri, '^[^?#]*') AS page,
    client AS visitor,
    900000000 AS window_us
FROM (SELECT *, false AS is_new FROM page_hits UNION ALL SELECT *, true FROM new_hits)
WHERE client IS NOT NULL AND ts IS NOT NULL AND uri IS NOT NULL
