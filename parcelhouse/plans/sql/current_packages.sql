-- The newest load of each package; ties go to the greatest other columns, nulls lowest.
SELECT DISTINCT ON (package_id) *
FROM packages
WHERE package_id IS NOT NULL
ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST
