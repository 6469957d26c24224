WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
items AS (FROM tagged WHERE contains(page, '/item/')),
baskets AS (
    FROM tagged h WHERE ends_with(page, '/basket')
        AND EXISTS (FROM items p WHERE p.client = h.client AND p.s = h.s AND p.t < h.t)
),
checkouts AS (
    FROM tagged h WHERE ends_with(page, '/checkout')
        AND EXISTS (FROM baskets p WHERE p.client = h.client AND p.s = h.s AND p.t < h.t)
),
confirmations AS (
    FROM tagged h WHERE ends_with(page, '/order/done')
        AND EXISTS (FROM checkouts p WHERE p.client = h.client AND p.s = h.s AND p.t < h.t)
)
SELECT
    session_date,
    count(*) AS sessions,
    count(*) FILTER ((client, s) IN (SELECT client, s FROM items)) AS reached_item,
    count(*) FILTER ((client, s) IN (SELECT client, s FROM baskets)) AS reached_basket,
    count(*) FILTER ((client, s) IN (SELECT client, s FROM checkouts)) AS reached_checkout,
    count(*) FILTER ((client, s) IN (SELECT client, s FROM confirmations)) AS reached_order
FROM (@sessions)
GROUP BY session_date
