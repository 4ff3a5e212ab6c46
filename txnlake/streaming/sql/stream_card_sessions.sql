WITH marked AS (
    SELECT *, (trans_ts - lag(trans_ts) OVER (PARTITION BY cc_num ORDER BY trans_ts) <= INTERVAL 30 MINUTE) IS NOT TRUE AS starts
    FROM card_events
)
SELECT cc_num, min(trans_ts) AS session_start, max(trans_ts) AS session_end, count(DISTINCT trans_num) AS txn_count,
       max(amt) AS max_amount, count(*) FILTER (is_fraud = 1) > 0 AS has_fraud
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY cc_num ORDER BY trans_ts) AS session_no FROM marked)
GROUP BY cc_num, session_no
