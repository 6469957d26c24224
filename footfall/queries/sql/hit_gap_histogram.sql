WITH pauses AS (
    SELECT client, t - lag(t) OVER (PARTITION BY client ORDER BY t) AS gap FROM (@feed_hits)
),
limits AS (SELECT 0::BIGINT AS upper_s UNION ALL SELECT 1::BIGINT << i FROM range(42) r(i))
SELECT
    upper_s,
    count(*) AS gaps,
    count(DISTINCT client) AS client_count,
    sum(count(*)) OVER (ORDER BY upper_s) / sum(count(*)) OVER () AS cumulative_share
FROM pauses ASOF JOIN limits ON gap <= upper_s * 1000000
GROUP BY upper_s
