-- The raw log's hits, set up for 15-minute sessions per client.
SELECT
    line_id, file_id, raw_line, tokens, t,
    split_part(tokens[3], ':', 1) AS client,
    tokens[13] AS uri,
    regexp_full_match(tokens[8], '5\d\d') AS failed,
    string_split(raw_line, '"') AS quoted,
    CASE WHEN len(quoted) > 4 THEN array_to_string(quoted[4:-2], '"') END AS user_agent,
    client AS visitor,
    900000000 AS window_us
FROM (@checked_lines)
WHERE verdict = 'ok'
