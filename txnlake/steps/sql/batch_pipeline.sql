WITH keyed AS (
    SELECT *, coalesce(('0x' || md5(coalesce(getvariable('key_secret'), '') || cc_num)[:13])::BIGINT, 0) * 256 AS customer_key,
           coalesce(('0x' || md5(merchant)[:13])::BIGINT, 0) * 256 AS merchant_key
    FROM csv_silver
)
SELECT trans_num, customer_key, merchant_key, strftime(trans_ts, '%Y%m%d')::INT AS date_key, trans_ts,
       hour(trans_ts)::INT AS trans_hour, amt, lat, long, merch_lat, merch_long, is_fraud
FROM keyed
WHERE cc_num IS NOT NULL AND merchant IS NOT NULL
