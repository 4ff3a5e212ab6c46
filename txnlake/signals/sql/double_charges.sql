SELECT trans_num, cc_num, merchant, amt, trans_ts, lag(trans_num) OVER same AS previous_trans_num,
       (epoch_us(trans_ts) - epoch_us(lag(trans_ts) OVER same)) // 1000000 AS gap_seconds
FROM timed_facts
WINDOW same AS (PARTITION BY cc_num, merchant, amt ORDER BY trans_ts, trans_num)
QUALIFY trans_ts - lag(trans_ts) OVER same <= INTERVAL 300 SECOND
