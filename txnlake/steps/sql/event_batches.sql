SELECT seq // 50 AS batch_no, count(*) AS event_count, min(unix_time) AS first_unix_time, max(unix_time) AS last_unix_time
FROM (SELECT unix_time, row_number() OVER (ORDER BY unix_time) - 1 AS seq FROM history)
GROUP BY ALL
