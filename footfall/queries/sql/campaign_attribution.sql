WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
ordering AS (
    SELECT client, min(t) AS ordered
    FROM tagged
    WHERE ends_with(page, '/order/done')
    GROUP BY client, s
),
arrivals AS (
    SELECT client, t, regexp_extract(uri, '[?&]utm_source=([^&#]*)', 1) AS source
    FROM hits
    WHERE source <> ''
),
credited AS (
    SELECT o.client, source, ordered - t AS lead_us
    FROM ordering o
    LEFT JOIN arrivals a ON a.client = o.client AND t BETWEEN ordered - 604800000000 AND ordered
    QUALIFY row_number() OVER (PARTITION BY o.client, ordered ORDER BY t DESC, source) = 1
)
SELECT
    coalesce(source, '(direct)') AS traffic_source,
    count(*) AS sessions,
    count(DISTINCT client) AS client_count,
    avg(lead_us) / 1e6 AS avg_lead_s
FROM credited
GROUP BY traffic_source
