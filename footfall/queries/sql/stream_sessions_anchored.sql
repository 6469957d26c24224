WITH hits AS (@on_time_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT client, session_start, session_end, n AS hit_count, once_only AS once_only_urls FROM sessions
