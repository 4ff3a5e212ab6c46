SELECT trans_num, merchant, trans_ts, count(*) OVER before AS prior_txns,
       count(*) FILTER (is_fraud = 1) OVER before AS prior_frauds, prior_frauds / nullif(prior_txns, 0) AS prior_fraud_rate
FROM timed_facts
WINDOW before AS (PARTITION BY merchant ORDER BY trans_ts
                  RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
