WITH hits AS (
    SELECT * REPLACE (client || ' ' || coalesce(user_agent, '-') AS visitor) FROM (@log_hits)
),
tagged AS (@anchored_hits)
SELECT
    client,
    coalesce(min(user_agent), '-') AS user_agent,
    make_timestamp(s) AS session_start,
    count(*) AS hit_count,
    max(t) - s AS duration_us,
    count(DISTINCT visitor) OVER (PARTITION BY client) AS client_agents
FROM tagged
GROUP BY client, visitor, s
