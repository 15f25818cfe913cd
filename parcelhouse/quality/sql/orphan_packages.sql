-- Raw packages whose sender is no customer.
SELECT package_id, sender_customer_id, _loaded_at
FROM packages
WHERE NOT EXISTS (SELECT 1 FROM customers WHERE customer_id = sender_customer_id)
