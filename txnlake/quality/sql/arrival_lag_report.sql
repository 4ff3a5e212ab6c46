WITH hours AS (
    SELECT date_trunc('hour', event_enqueued_ts) AS arrival_hour, count(*) AS delivery_count,
           count(*) - count(lag) AS untimed_count, count(*) FILTER (lag < 0) AS early_count,
           count(*) FILTER (lag > 3600) AS late_count, count(lag) AS n, list(lag ORDER BY lag) AS lags
    FROM (SELECT *, floor((epoch_us(event_enqueued_ts) - epoch_us(trans_ts)) / 1e6)::BIGINT AS lag FROM live)
    GROUP BY ALL
)
SELECT * EXCLUDE (n, lags), lags[(n + 1) // 2] AS lag_p50, lags[(95 * n + 99) // 100] AS lag_p95, lags[n] AS lag_max
FROM hours
