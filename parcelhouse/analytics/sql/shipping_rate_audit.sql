-- The list price of each package beside its bill.
WITH sized AS (
    SELECT
        package_id, staged.service_type, raw.weight_lbs AS w, raw.shipping_cost,
        if(w > 0, greatest(w, raw.length_in * raw.width_in * raw.height_in / 139), NULL) AS billable_weight_lbs
    FROM current_packages raw
    JOIN stg_packages staged USING (package_id)
)
SELECT
    package_id, service_type, billable_weight_lbs,
    (5 + if(w <= 1, 3, if(w <= 5, 5, if(w <= 20, 8 + 0.5 * (w - 5), 15 + 0.3 * (w - 20)))) * billable_weight_lbs / w)
    * MAP {'GROUND': 1, 'EXPRESS': 2.5, 'NEXT_DAY': 4, 'FREIGHT': 0.8}[service_type] AS list_price,
    shipping_cost AS billed_cost, shipping_cost / list_price AS billed_ratio
FROM sized
