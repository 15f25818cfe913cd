-- One row of counts over the current rows of the four main tables.
SELECT
    count(*) AS total_packages,
    count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'in_transit') AS in_transit,
    count(*) FILTER (status = 'exception') AS exceptions,
    100 * delivered / nullif(count(*), 0) AS delivered_pct,
    (SELECT count(*) FROM stg_customers) AS total_customers,
    (SELECT count(*) FROM stg_customers WHERE customer_type = 'business') AS business_customers,
    (SELECT count(*) FROM stg_customers WHERE customer_type = 'residential') AS residential_customers,
    (SELECT count(*) FROM current_events) AS total_events,
    (SELECT count(*) FROM current_events) / nullif(count(*), 0) AS events_per_package,
    (SELECT count(*) FROM stg_locations) AS total_locations,
    (SELECT count(*) FROM stg_locations WHERE location_type = 'hub') AS hubs,
    (SELECT count(*) FROM stg_locations WHERE location_type = 'distribution_center') AS distribution_centers
FROM stg_packages
