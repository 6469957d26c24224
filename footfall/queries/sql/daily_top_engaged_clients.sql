WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions),
ranked AS (
    SELECT
        session_date,
        row_number() OVER (
            PARTITION BY session_date ORDER BY sum(d) * 1000000000000000 // count(*) DESC, client
        ) AS place,
        client,
        count(*) AS session_count,
        avg(d) / 1e6 AS avg_duration_s
    FROM sessions
    WHERE n > 1
    GROUP BY session_date, client
)
SELECT today.*, yesterday.place AS previous_place
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.client = today.client AND yesterday.session_date = today.session_date - 1
WHERE today.place <= 20
