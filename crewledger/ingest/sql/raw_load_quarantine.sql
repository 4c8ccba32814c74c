SELECT * EXCLUDE (fields) FROM (${judged_lines}) WHERE reason IS NOT NULL
