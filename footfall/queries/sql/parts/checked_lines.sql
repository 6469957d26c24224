-- Every archived line with its tokens (numbered from 1), its time in microseconds and a verdict.
WITH split AS (
    SELECT
        *,
        regexp_split_to_array(regexp_replace(raw_line, '[ \t-\r]+$', ''), '[ \t-\r]+') AS tokens
    FROM access_log
),
timed AS (
    SELECT *, CASE
        WHEN regexp_matches(tokens[1], '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{5}')
        THEN epoch_us(TRY_CAST(left(tokens[1], 25) AS TIMESTAMP))
    END AS t
    FROM split
)
SELECT *, CASE
    WHEN len(tokens) < 13 THEN 'too_few_tokens'
    WHEN t IS NULL THEN 'bad_timestamp'
    WHEN substr(tokens[1], 27, 1) <> 'Z' THEN 'bad_zone'
    WHEN len(string_split(rtrim(tokens[3], ':'), ':')) <> 2 THEN 'bad_client'
    ELSE 'ok'
END AS verdict
FROM timed
