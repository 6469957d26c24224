WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, raw_line) AS copy_no
    FROM (@log_hits) JOIN log_files USING (file_id)
),
first_arrivals AS (
    FROM copies
    QUALIFY row_number() OVER (
        PARTITION BY file_name, raw_line, copy_no ORDER BY delivered_at, file_id
    ) = 1
),
sorted AS (
    SELECT
        balancer,
        unnest([50, 90, 99, 100]) AS pct,
        count(*) AS hits,
        list_sort(list(epoch_us(delivered_at) - t)) AS lags
    FROM first_arrivals
    GROUP BY balancer
)
SELECT balancer, pct, hits, ceil(lags[(pct * hits + 99) // 100] / 60e6)::BIGINT AS lag_minutes
FROM sorted
