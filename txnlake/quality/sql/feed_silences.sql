SELECT lag(event_enqueued_ts) OVER (ORDER BY event_enqueued_ts) AS silent_from, event_enqueued_ts AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM live
QUALIFY silent_until > silent_from + INTERVAL 1 HOUR
