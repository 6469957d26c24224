WITH hits AS (@feed_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT client, session_start, n AS hit_count, once_only AS once_only_urls, distinct_urls
FROM sessions
