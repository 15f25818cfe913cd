-- The newest row of each package among the stored and the accepted rows.
SELECT DISTINCT ON (package_id) *
FROM (SELECT * FROM packages UNION ALL SELECT * FROM accepted_packages)
ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST
