WITH hits AS (
    SELECT
        user_id AS client, user_id AS visitor, epoch_us(ts) AS t, event_type AS uri,
        86400000000 AS window_us
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT
    client AS user_id,
    session_start,
    n AS event_count,
    CASE WHEN n > 1 THEN d END AS duration_us,
    once_only AS once_only_types
FROM sessions
