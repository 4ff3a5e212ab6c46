SELECT 'bronze' AS table_name, count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_rows,
       coalesce(sum(amt), 0) AS total_amount
FROM csv_bronze
UNION ALL SELECT 'silver', count(*), count(*) FILTER (is_fraud = 1), coalesce(sum(amt), 0) FROM csv_silver
UNION ALL SELECT 'fact_transaction', count(*), count(*) FILTER (is_fraud = 1), coalesce(sum(amt), 0) FROM csv_facts
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM (SELECT DISTINCT cc_num FROM csv_silver)
UNION ALL SELECT 'dim_merchant', count(*), NULL, NULL FROM (SELECT DISTINCT merchant FROM csv_silver)
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM (SELECT DISTINCT trans_ts::DATE FROM csv_silver)
