SELECT arrival_id, trans_num, amt, coalesce(c.txns, 0) AS card_txns, c.mean AS card_mean_amount,
       amt / c.mean AS amount_ratio, coalesce(m.txns, 0) AS merchant_txns, m.frauds / m.txns AS merchant_fraud_rate
FROM live
LEFT JOIN (SELECT cc_num, count(*) AS txns, avg(amt) AS mean FROM facts GROUP BY ALL) c USING (cc_num)
LEFT JOIN (SELECT merchant, count(*) AS txns, count(*) FILTER (is_fraud = 1) AS frauds FROM facts GROUP BY ALL) m
    USING (merchant)
