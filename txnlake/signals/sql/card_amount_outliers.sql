SELECT trans_num, cc_num, amt, is_fraud, card_txns, card_median, amt / card_median AS amount_ratio
FROM facts
JOIN (SELECT cc_num, count(*) AS card_txns, list(amt ORDER BY amt)[(count(*) + 1) // 2] AS card_median
      FROM facts GROUP BY ALL) USING (cc_num)
WHERE card_txns >= 10 AND amt > 8 * card_median
