-- Each package against every delivery on its route in the 30 days before it was created.
SELECT
    p.package_id, p.created_date,
    count(*) FILTER (h.known_from >= p.created_date - 7) AS route_volume_7d,
    count(h.package_id) AS route_volume_30d,
    coalesce(
        avg(h.actual_transit_hours) FILTER (h.known_from >= p.created_date - 7), avg(h.actual_transit_hours), 48
    ) AS route_avg_transit_hours_7d,
    coalesce(avg(h.actual_transit_hours), 48) AS route_avg_transit_hours_30d,
    coalesce(avg(h.is_on_time::INT), 0.85) AS route_on_time_rate_30d
FROM int_deliveries_enriched p
LEFT JOIN (
    SELECT *, delivered_at::DATE AS known_from
    FROM int_deliveries_enriched
    WHERE delivered_at IS NOT NULL
) h
    ON h.origin_region = p.origin_region AND h.destination_region = p.destination_region
    AND h.service_type = p.service_type AND h.package_id <> p.package_id
    AND h.actual_transit_hours BETWEEN 0 AND 720
    AND h.known_from BETWEEN p.created_date - 30 AND p.created_date - 1
GROUP BY p.package_id, p.created_date
