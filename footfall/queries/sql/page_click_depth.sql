WITH RECURSIVE hits AS (@feed_hits),
tagged AS (@anchored_hits),
links AS MATERIALIZED (SELECT DISTINCT page, next_page FROM (@moves)),
routes (page, clicks) AS (
    SELECT 'https://shop.example.com:443/', 0
    UNION
    SELECT next_page, clicks + 1 FROM routes JOIN links USING (page) WHERE clicks < 10
)
SELECT page, min(clicks) AS click_depth
FROM (SELECT DISTINCT page FROM hits) LEFT JOIN routes USING (page)
GROUP BY page
