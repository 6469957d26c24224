WITH marked AS (
    SELECT
        make_timestamp(epoch_us(received_at))::DATE AS received_date,
        client IS NOT NULL AND ts IS NOT NULL AND uri IS NOT NULL AS complete,
        row_number() OVER (PARTITION BY client, ts, uri ORDER BY received_at) AS copy_no,
        epoch_us(received_at) - epoch_us(ts) AS lag_us
    FROM page_hits
)
SELECT
    received_date,
    count(*) AS row_count,
    count(*) FILTER (NOT complete) AS incomplete_rows,
    count(*) FILTER (complete AND copy_no > 1) AS repeated_rows,
    count(*) FILTER (complete AND lag_us < 0) AS early_rows,
    count(*) FILTER (complete AND lag_us > 3600000000) AS late_rows,
    max(lag_us) FILTER (complete) AS max_lag_us
FROM marked
GROUP BY received_date
