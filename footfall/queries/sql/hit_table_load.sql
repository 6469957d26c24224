WITH standing AS (
    FROM log_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
)
SELECT line_id, file_name, make_timestamp(t)::DATE AS hit_date, client, make_timestamp(t) AS ts, uri
FROM (@log_hits) JOIN standing USING (file_id)
