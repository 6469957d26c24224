WITH hits AS (
    SELECT * REPLACE (balancer || ' ' || client AS visitor)
    FROM (@log_hits) JOIN log_files USING (file_id)
),
tagged AS (@anchored_hits),
balancer_sessions AS (
    SELECT * FROM (@sessions) JOIN (SELECT DISTINCT visitor, balancer FROM hits) USING (visitor)
)
SELECT b.balancer, duration_line, url_line
FROM (SELECT DISTINCT balancer FROM log_files) b, LATERAL (
    WITH sessions AS (SELECT * FROM balancer_sessions x WHERE x.balancer = b.balancer)
    SELECT * FROM (@summary)
)
