WITH steps AS (
    FROM (@on_time_hits) WHERE ends_with(page, '/basket') OR ends_with(page, '/order/done')
)
SELECT DISTINCT client, make_timestamp(t) AS basket_ts
FROM steps b
WHERE ends_with(page, '/basket')
    AND NOT EXISTS (FROM steps x WHERE x.client = b.client AND x.t > b.t AND x.t <= b.t + 900000000)
