-- The last row of each package's history.
SELECT package_id, * EXCLUDE (package_id, position, total_events) FROM tracking_history WHERE position = total_events
