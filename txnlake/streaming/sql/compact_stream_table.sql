SELECT event_enqueued_ts::DATE AS arrival_date, count(*) AS row_count, count(DISTINCT trans_num) AS distinct_txns,
       min(arrival_id) AS first_arrival_id, max(arrival_id) AS last_arrival_id,
       coalesce(sum(amt), 0) AS total_amount, ceil(count(*) / 1000000)::BIGINT AS file_count
FROM live
GROUP BY ALL
