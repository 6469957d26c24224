-- Each row of "tagged" with the page that its session hits next, if any, and the pause until then.
SELECT client, s, page, lead(page) OVER w AS next_page, lead(t) OVER w - t AS gap
FROM tagged
WINDOW w AS (PARTITION BY client, s ORDER BY t, uri)
