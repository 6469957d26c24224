WITH hits AS (@log_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions),
judged AS (
    SELECT
        n, d,
        CASE
            WHEN NOT EXISTS (FROM tagged h WHERE failed AND h.client = x.client AND h.s = x.s)
            THEN 'clean'
            WHEN EXISTS (FROM tagged h WHERE failed AND h.client = x.client AND h.t = x.e)
            THEN 'ended_on_error'
            ELSE 'recovered'
        END AS outcome,
        EXISTS (
            FROM sessions y WHERE y.client = x.client AND y.s > x.s AND y.s <= x.e + 86400000000
        ) AS returned
    FROM sessions x
)
SELECT
    outcome,
    count(*) AS sessions,
    avg(n) AS avg_hits,
    avg(d) / 1e6 AS avg_duration_s,
    avg(returned::INT) AS return_rate
FROM judged
GROUP BY outcome
