WITH hits AS (@log_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT client, avg_duration_s, place FROM (@tally)
