WITH earlier AS (WITH hits AS (@feed_hits), tagged AS (@inactivity_hits) FROM (@sessions)),
later AS (
    WITH hits AS (@all_hits)
    SELECT client, s, max(t) AS e, count(*) AS hit_count, count(*) FILTER (is_new) AS added_hits
    FROM (@inactivity_hits)
    GROUP BY client, s
)
SELECT
    client, make_timestamp(s) AS session_start, make_timestamp(e) AS session_end,
    hit_count, added_hits,
    (
        SELECT count(*) FROM earlier x
        WHERE x.client = later.client AND x.s BETWEEN later.s AND later.e
    ) AS stored_sessions
FROM later
