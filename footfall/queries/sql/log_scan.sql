SELECT raw_line FROM access_log
