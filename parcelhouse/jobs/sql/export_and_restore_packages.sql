-- The raw packages, unchanged, once per format.
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM packages
