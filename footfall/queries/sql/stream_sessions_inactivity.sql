WITH hits AS (@on_time_hits),
tagged AS (@inactivity_hits),
sessions AS (@sessions)
SELECT client, session_start, session_end, n AS hit_count FROM sessions
