WITH earlier AS (WITH hits AS (@feed_hits), tagged AS (@anchored_hits) FROM (@sessions)),
later AS (WITH hits AS (@all_hits), tagged AS (@anchored_hits) FROM (@sessions))
SELECT
    client, session_start,
    CASE
        WHEN earlier.n IS NULL THEN 'insert' WHEN later.n IS NULL THEN 'delete' ELSE 'update'
    END AS change_type,
    earlier.n AS old_hit_count,
    earlier.session_end AS old_session_end,
    later.n AS hit_count,
    later.session_end
FROM earlier FULL JOIN later USING (client, session_start)
WHERE earlier.n IS DISTINCT FROM later.n OR earlier.e IS DISTINCT FROM later.e
