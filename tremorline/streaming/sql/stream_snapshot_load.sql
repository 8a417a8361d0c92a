SELECT * EXCLUDE (line, reason) FROM ${snapshot_records} WHERE reason IS NULL
