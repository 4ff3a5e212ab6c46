SELECT 'vw_fact_transaction' AS view_name, count(*) FILTER (origin = 'batch') AS rows_before, count(*) AS rows_after
FROM merged
UNION ALL SELECT 'vw_dim_customer', count(*), count(*) FROM customers
UNION ALL SELECT 'vw_dim_merchant', count(*), count(*) FROM merchants
UNION ALL SELECT 'vw_dim_date', count(*), count(*) FROM dates
