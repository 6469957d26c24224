WITH hits AS (@log_hits),
tagged AS (@anchored_hits),
sessions AS (@sessions)
SELECT once_only_urls, sessions, url_line AS summary_line FROM (@summary)
