WITH hits AS (@feed_hits),
tagged AS (@inactivity_hits),
sessions AS (@sessions)
SELECT client, session_start, session_end, d AS duration_us, n AS hit_count, distinct_urls
FROM sessions
