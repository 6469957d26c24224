WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions),
longest AS (
    SELECT * FROM sessions WHERE n > 1
    QUALIFY row_number() OVER (PARTITION BY client ORDER BY d DESC, s) = 1
)
SELECT
    client, session_start, d AS duration_us, n AS hit_count, rank() OVER (ORDER BY d DESC) AS place
FROM longest
