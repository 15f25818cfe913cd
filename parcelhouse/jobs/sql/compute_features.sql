-- What each daily feature table covers.
SELECT
    table_name, row_count, coalesce(packages, 0)::BIGINT AS packages_covered, revenue_covered,
    TIMESTAMPTZ '2024-12-31 12:00:00+00' AS computed_at
FROM (
    SELECT 'daily_delivery_features', count(*), count(*), NULL FROM daily_delivery_features
    UNION ALL
    SELECT 'daily_customer_features', count(*), sum(total_packages_365d), coalesce(sum(total_spend_90d), 0)
    FROM daily_customer_features
    UNION ALL
    SELECT 'daily_route_features', count(*), sum(total_packages), coalesce(sum(total_revenue), 0)
    FROM daily_route_features
) AS counted (table_name, row_count, packages, revenue_covered)
