-- The valid landed packages, stamped with the run time.
SELECT * EXCLUDE (file_name, problems), TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _loaded_at
FROM landed_packages
WHERE problems = []
