SELECT
    file_id, file_name,
    count(line_id) AS line_count,
    count(*) FILTER (regexp_full_match(raw_line, '[ \t-\r]*')) AS blank_lines,
    coalesce(sum(strlen(raw_line)), 0)::BIGINT AS byte_count,
    count(*) FILTER (verdict = 'ok') AS hit_count,
    make_timestamp(min(t) FILTER (verdict = 'ok')) AS first_ts,
    make_timestamp(max(t) FILTER (verdict = 'ok')) AS last_ts
FROM log_files LEFT JOIN (@checked_lines) USING (file_id)
GROUP BY file_id, file_name
