WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
collapsed AS (
    SELECT * FROM tagged
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY client, s ORDER BY t, uri)
),
paths AS (
    SELECT client, s, lag(page, 2) OVER w AS page_1, lag(page) OVER w AS page_2, page AS page_3
    FROM collapsed
    WINDOW w AS (PARTITION BY client, s ORDER BY t, uri)
),
counted AS (
    SELECT page_1, page_2, page_3, count(DISTINCT (client, s)) AS sessions, count(*) AS occurrences
    FROM paths
    WHERE page_1 IS NOT NULL
    GROUP BY page_1, page_2, page_3
)
SELECT row_number() OVER (ORDER BY sessions DESC, page_1, page_2, page_3) AS place, *
FROM counted
QUALIFY place <= 100
