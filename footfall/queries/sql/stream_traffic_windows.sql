SELECT
    time_bucket(INTERVAL 5 MINUTE, make_timestamp(t)) - to_minutes(back) AS window_start,
    count(*) AS hits,
    count(DISTINCT client) AS client_count
FROM (SELECT client, t, unnest([0, 5, 10]) AS back FROM (@on_time_hits))
GROUP BY window_start
