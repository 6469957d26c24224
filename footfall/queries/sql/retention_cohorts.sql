WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions),
cohorts AS (
    SELECT
        client,
        min(session_date) AS cohort_date,
        count(*) OVER (PARTITION BY min(session_date)) AS cohort_size
    FROM sessions
    GROUP BY client
)
SELECT
    cohort_date,
    (session_date - cohort_date)::INT AS day_offset,
    count(DISTINCT client) AS active_clients,
    count(*) AS sessions,
    cohort_size,
    count(DISTINCT client) / cohort_size AS retention
FROM sessions JOIN cohorts USING (client)
GROUP BY cohort_date, session_date, cohort_size
