SELECT 'fact_transaction' AS table_name, count(*) AS row_count FROM merged
UNION ALL SELECT 'dim_customer', count(*) FROM customers
UNION ALL SELECT 'dim_merchant', count(*) FROM merchants
UNION ALL SELECT 'dim_date', count(*) FROM dates
