SELECT DISTINCT client, make_timestamp(t) AS ts, uri FROM (@on_time_hits)
