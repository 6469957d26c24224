WITH hits AS (@feed_hits),
tagged AS (@anchored_hits)
SELECT
    page AS from_page,
    next_page AS to_page,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY page) AS share,
    avg(gap) / 1e6 AS avg_gap_s
FROM (@moves)
WHERE next_page IS NOT NULL
GROUP BY page, next_page
