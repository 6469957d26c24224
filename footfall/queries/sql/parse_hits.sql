SELECT line_id, client, make_timestamp(t) AS ts, uri FROM (@log_hits)
