SELECT line_id, verdict FROM (@checked_lines)
