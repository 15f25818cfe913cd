-- The raw weather table.
SELECT * EXCLUDE (body, code) FROM usable_weather
