WITH arrivals AS (SELECT * FROM first_live WHERE trans_num IS NOT NULL),
members AS (
    SELECT 'customer' AS dimension, cc_num::VARCHAR AS natural_key, false AS added, customer_key AS surrogate_key
    FROM customers
    UNION ALL SELECT 'merchant', merchant, false, merchant_key FROM merchants
    UNION ALL SELECT 'date', trans_date::VARCHAR, false, date_key FROM dates
    UNION ALL
    SELECT 'customer', cc_num::VARCHAR, true, coalesce(('0x' || md5(coalesce(getvariable('key_secret'), '') || cc_num)[:13])::BIGINT, 0) * 256
    FROM (SELECT cc_num FROM arrivals EXCEPT SELECT cc_num FROM customers)
    UNION ALL
    SELECT 'merchant', merchant, true, coalesce(('0x' || md5(merchant)[:13])::BIGINT, 0) * 256
    FROM (SELECT merchant FROM arrivals EXCEPT SELECT merchant FROM merchants)
    UNION ALL
    SELECT 'date', trans_date::VARCHAR, true, date_key
    FROM (SELECT trans_date, date_key FROM arrivals EXCEPT SELECT trans_date, date_key FROM dates)
),
usage AS (
    SELECT unnest(['customer', 'merchant', 'date']) AS dimension,
           unnest([cc_num::VARCHAR, merchant, trans_date::VARCHAR]) AS natural_key, origin
    FROM merged
)
SELECT dimension, natural_key, added, count(origin) AS fact_count, surrogate_key
FROM members LEFT JOIN usage USING (dimension, natural_key)
WHERE natural_key IS NOT NULL
GROUP BY ALL
