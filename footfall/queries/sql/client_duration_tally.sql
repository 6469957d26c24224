WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT client, session_count, total_duration_us, avg_duration_s FROM (@tally)
