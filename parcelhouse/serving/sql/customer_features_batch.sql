-- The senders of the landed packages.
SELECT * FROM served_customer_features WHERE customer_id IN (SELECT sender_customer_id FROM package_drops)
