WITH RECURSIVE hits AS (@feed_hits),
tagged AS (@anchored_hits),
links AS MATERIALIZED (
    SELECT page, next_page, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
    FROM (@moves)
    WHERE next_page IS NOT NULL
    GROUP BY page, next_page
),
pages AS MATERIALIZED (
    SELECT page, page NOT IN (SELECT page FROM links) AS dead_end, count(*) OVER () AS size
    FROM (SELECT DISTINCT page FROM hits)
),
scores (step, page, score) AS (
    SELECT 0, page, 1 / size FROM pages
    UNION ALL
    SELECT
        step + 1,
        page,
        0.15 / size + 0.85 * (coalesce(received, 0) + sum(score * dead_end::INT) OVER () / size)
    FROM scores
    JOIN pages USING (page)
    LEFT JOIN (
        SELECT next_page AS page, sum(score * share) AS received
        FROM scores JOIN links USING (page)
        GROUP BY next_page
    ) USING (page)
    WHERE step < 20
)
SELECT page, score FROM scores WHERE step = 20
