-- The problems of the landed rows by file and column.
WITH landed AS (
    SELECT 'package_drops' AS source_table, file_name, problems FROM landed_packages
    UNION ALL SELECT 'event_drops', file_name, problems FROM landed_events
), found AS (
    SELECT *, unnest(problems) AS pair, count(*) OVER (PARTITION BY source_table, file_name) AS file_rows FROM landed
)
SELECT source_table, file_name, pair[1] AS column_name, pair[2] AS problem, count(*) AS bad_rows, file_rows
FROM found
GROUP BY ALL
