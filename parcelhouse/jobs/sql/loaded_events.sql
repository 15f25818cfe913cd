-- The raw event table after the valid landed scans are appended.
SELECT * FROM tracking_events
UNION ALL
SELECT * EXCLUDE (file_name, problems), TIMESTAMPTZ '2024-12-31 12:00:00+00' FROM landed_events WHERE problems = []
