-- The example customer.
SELECT * FROM served_customer_features WHERE customer_id = 'CUST00000001'
