WITH spans AS (
    SELECT
        client, t,
        count(*) OVER (PARTITION BY client) AS hit_count,
        count(*) OVER span AS peak_hits,
        count(DISTINCT uri) OVER span AS peak_urls
    FROM (@feed_hits)
    WINDOW span AS (PARTITION BY client ORDER BY t RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING)
)
SELECT client, hit_count, peak_hits, make_timestamp(t) AS peak_start, peak_urls
FROM spans
QUALIFY row_number() OVER (PARTITION BY client ORDER BY peak_hits DESC, t) = 1
