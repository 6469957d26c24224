-- The rows of "hits", each with the start s of its inactivity session.
SELECT *, max(opening) OVER (PARTITION BY visitor ORDER BY t) AS s
FROM (
    SELECT *, CASE
        WHEN t - lag(t) OVER (PARTITION BY visitor ORDER BY t) <= window_us THEN NULL ELSE t
    END AS opening
    FROM hits
)
