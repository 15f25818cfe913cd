-- The newest row in which each location is an active hub or distribution center.
SELECT location_id, latitude, longitude, city, state
FROM (
    SELECT DISTINCT ON (location_id) *
    FROM locations
    WHERE is_active AND location_type IN ('hub', 'distribution_center')
    ORDER BY _loaded_at DESC, COLUMNS(*) DESC NULLS LAST
)
