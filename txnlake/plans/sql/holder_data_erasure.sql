WITH expired AS (
    SELECT cc_num, true AS is_expired FROM typed WHERE cc_num IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (trans_ts >= '2024-03-01') = 0
),
-- A joined name is never null, so every silver and customer row has a detail until it is erased.
layers AS (
    SELECT if(table_name = 'card_history', 'bronze', 'stream_bronze') AS layer, cc_num, amt,
           coalesce(first, last, gender, street, city, state, job, dob) IS NOT NULL
               OR coalesce(zip, lat, long, city_pop) IS NOT NULL AS has_details
    FROM typed
    UNION ALL SELECT 'silver', cc_num, amt, true FROM silver
    UNION ALL SELECT 'stream_silver', cc_num, amt, true FROM first_live
    UNION ALL SELECT 'dim_customer', cc_num, NULL, true FROM customers
    UNION ALL SELECT 'fact_transaction', cc_num, amt, coalesce(lat, long) IS NOT NULL FROM merged
)
SELECT table_name, count(layer) AS row_count, count(is_expired) AS erased_rows,
       count(*) FILTER (has_details AND is_expired IS NULL) AS detailed_rows,
       coalesce(sum(amt) FILTER (NOT isnan(amt)), 0) AS total_amount
FROM unnest(['bronze', 'stream_bronze', 'silver', 'stream_silver', 'dim_customer', 'fact_transaction']) names(table_name)
LEFT JOIN layers ON layer = table_name
LEFT JOIN expired USING (cc_num)
GROUP BY ALL
