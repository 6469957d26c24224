-- The hits that arrived within an hour of their time.
SELECT * FROM (@feed_hits) WHERE abs(received - t) <= 3600000000
