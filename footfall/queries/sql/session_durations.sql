WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT client, session_start, d AS duration_us, n AS hit_count FROM sessions WHERE n > 1
