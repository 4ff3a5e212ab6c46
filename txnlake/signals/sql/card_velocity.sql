SELECT trans_num, cc_num, trans_ts, count(*) OVER last_hour AS txns_1h, count(*) OVER last_day AS txns_24h,
       coalesce(sum(amt) OVER last_day, 0) AS amount_24h,
       (epoch_us(trans_ts) - max(epoch_us(trans_ts)) OVER earlier) // 1000000 AS seconds_since_previous
FROM timed_facts
WINDOW last_hour AS (PARTITION BY cc_num ORDER BY epoch_us(trans_ts) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
       last_day AS (PARTITION BY cc_num ORDER BY epoch_us(trans_ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY cc_num ORDER BY epoch_us(trans_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
