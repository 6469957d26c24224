SELECT make_timestamp(t)::DATE AS hit_date, client, make_timestamp(t) AS ts, uri FROM (@log_hits)
