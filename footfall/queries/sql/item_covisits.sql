WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
items AS MATERIALIZED (
    SELECT client, s, page, row_number() OVER (PARTITION BY client, s ORDER BY t, uri) AS view_no
    FROM tagged
    WHERE contains(page, '/item/')
),
pairs AS (
    SELECT a.page, b.page AS other_page, count(DISTINCT (client, s)) AS sessions
    FROM items a JOIN items b USING (client, s)
    WHERE abs(a.view_no - b.view_no) <= 5 AND a.page <> b.page
    GROUP BY a.page, b.page
)
SELECT
    page,
    row_number() OVER (PARTITION BY page ORDER BY sessions DESC, other_page) AS place,
    other_page,
    sessions
FROM pairs
QUALIFY place <= 5
