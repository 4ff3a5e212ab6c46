WITH events AS (
    SELECT is_fraud, row_number() OVER copies = 1 AS is_original,
           max(trans_ts) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - trans_ts AS behind,
           event_enqueued_ts - first_value(event_enqueued_ts) OVER copies AS after_original
    FROM live
    WHERE trans_num IS NOT NULL
    WINDOW copies AS (PARTITION BY trans_num ORDER BY arrival_id)
)
SELECT delay_seconds, count(*) FILTER (is_original) AS original_count, count(*) FILTER (NOT is_original) AS repeat_count,
       count(*) FILTER (is_original AND epoch(behind) > delay_seconds) AS late_originals,
       count(*) FILTER (is_original AND epoch(behind) > delay_seconds AND is_fraud = 1) AS late_frauds,
       count(*) FILTER (NOT is_original AND epoch(after_original) > delay_seconds) AS escaped_repeats
FROM (VALUES (60), (600), (3600), (21600), (86400), (604800)) delays (delay_seconds) LEFT JOIN events ON true
GROUP BY ALL
