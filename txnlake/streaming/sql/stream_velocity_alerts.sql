SELECT cc_num, time_bucket(INTERVAL 5 MINUTE, trans_ts) - back AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT trans_num) AS txn_count, count(DISTINCT merchant) AS merchant_count, max(amt) AS max_amount
FROM (SELECT *, unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS back FROM card_events)
GROUP BY cc_num, window_start
HAVING txn_count >= 3
