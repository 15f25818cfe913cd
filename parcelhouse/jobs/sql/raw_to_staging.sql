-- Staged packages, but with the status as loaded and no derived volume.
SELECT
    staged.* REPLACE (coalesce(raw.volume_cubic_in, 0) AS volume_cubic_in, raw.status AS status),
    TIMESTAMPTZ '2024-12-31 12:00:00+00' AS _transformed_at
FROM stg_packages staged
JOIN current_packages raw USING (package_id)
