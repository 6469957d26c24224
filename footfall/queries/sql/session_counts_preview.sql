WITH hits AS (@log_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT client, session_start, n AS hit_count FROM sessions ORDER BY client, s LIMIT 20
