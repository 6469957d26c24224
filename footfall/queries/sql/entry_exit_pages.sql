WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
marked AS (
    SELECT page, lag(t) OVER w IS NULL AS is_entry, lead(t) OVER w IS NULL AS is_exit
    FROM tagged
    WINDOW w AS (PARTITION BY client, s ORDER BY t, uri)
)
SELECT
    page,
    count(*) AS hits,
    count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (is_exit) AS exits,
    count(*) FILTER (is_entry AND is_exit) AS bounces,
    bounces / nullif(entries, 0) AS bounce_rate
FROM marked
GROUP BY page
