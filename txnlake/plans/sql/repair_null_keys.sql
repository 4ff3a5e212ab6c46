SELECT trans_num, customer_key IS NULL AND s.cc_num IS NOT NULL AS customer_repaired,
       merchant_key IS NULL AND s.merchant IS NOT NULL AS merchant_repaired, s.cc_num, s.merchant
FROM gold JOIN streamed s USING (trans_num)
WHERE customer_key IS NULL OR merchant_key IS NULL
