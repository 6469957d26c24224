WITH RECURSIVE feed AS (@feed_hits),
holders AS MATERIALIZED (
    SELECT DISTINCT client, regexp_extract(uri, '[?&]vid=([^&#]*)', 1) AS token
    FROM feed
    WHERE token <> ''
),
reached (client, origin) AS (
    SELECT DISTINCT client, client FROM feed
    UNION
    SELECT b.client, origin
    FROM reached r JOIN holders a ON a.client = r.client JOIN holders b ON b.token = a.token
    WHERE origin < b.client
),
members AS (SELECT client, min(origin) AS group_client FROM reached GROUP BY client),
hits AS (SELECT * REPLACE (group_client AS visitor) FROM feed JOIN members USING (client)),
pooled AS (
    SELECT group_client, count(DISTINCT client) AS group_size, count(DISTINCT s) AS group_sessions
    FROM (@anchored_hits)
    GROUP BY group_client
)
SELECT client, group_client, group_size, group_sessions
FROM members JOIN pooled USING (group_client)
