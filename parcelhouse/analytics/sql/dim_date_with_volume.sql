-- Each day of the date dimension with its shipped and delivered packages.
SELECT
    *,
    (SELECT count(*) FROM stg_packages WHERE created_date = full_date) AS packages_shipped,
    (SELECT count(*) FROM stg_packages WHERE actual_delivery_date = full_date) AS packages_delivered
FROM dim_date
