WITH hits AS (@log_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT
    multi_hit_sessions AS sessions,
    multi_hit_hits AS hits,
    total_us / 1e6 AS total_duration_s,
    duration_line AS summary_line
FROM (@summary)
