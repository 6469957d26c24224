WITH hits AS (@log_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT hits, sessions, multi_hit_sessions, once_only_urls, seconds_per_hit FROM (@summary)
