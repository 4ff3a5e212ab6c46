WITH on_time AS (SELECT * FROM live WHERE abs(epoch_us(trans_ts) - epoch_us(event_enqueued_ts)) <= 3600e6)
SELECT date_trunc('hour', trans_ts) AS window_start, state, count(*) AS delivery_count,
       count(DISTINCT trans_num) AS txn_count, count(DISTINCT trans_num) FILTER (is_fraud = 1) AS fraud_txns
FROM on_time
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(trans_ts) FROM on_time) - INTERVAL 3 HOUR
GROUP BY ALL
