-- The last usable reply of each facility and date.
SELECT DISTINCT ON (location_id, date) * FROM usable_weather ORDER BY _loaded_at DESC, body DESC
