WITH hits AS (@on_time_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT place, client, session_count, avg_duration_s FROM (@tally) WHERE place <= 20
