WITH frauds AS (
    SELECT *, (trans_ts - lag(trans_ts) OVER (PARTITION BY cc_num ORDER BY trans_ts) <= INTERVAL 48 HOUR) IS NOT TRUE AS starts
    FROM timed_facts
    WHERE is_fraud = 1
),
episodes AS (
    SELECT cc_num, episode_no, min(trans_ts) AS first_ts, max(trans_ts) AS last_ts, count(*) AS fraud_txns,
           sum(amt) AS fraud_amount, count(DISTINCT merchant) AS merchant_count
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY cc_num ORDER BY trans_ts))::INT AS episode_no FROM frauds)
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM timed_facts f
           WHERE f.cc_num = e.cc_num AND is_fraud = 0 AND trans_ts BETWEEN first_ts AND last_ts) AS legitimate_txns
FROM episodes e
