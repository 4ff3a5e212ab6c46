SELECT cc_num, customer_key FROM customers
UNION ALL
SELECT cc_num, coalesce(('0x' || md5(coalesce(getvariable('key_secret'), '') || cc_num)[:13])::BIGINT, 0) * 256
FROM (SELECT cc_num FROM first_live WHERE trans_num IS NOT NULL AND cc_num IS NOT NULL EXCEPT SELECT cc_num FROM customers)
