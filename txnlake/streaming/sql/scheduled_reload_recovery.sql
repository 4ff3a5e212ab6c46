WITH arrivals AS (SELECT *, if(event_enqueued_ts < '2024-03-20', 2, 5) AS read_in FROM message_bronze),
kept AS (
    SELECT * FROM arrivals
    QUALIFY row_number() OVER (
        PARTITION BY trans_num
        ORDER BY event_enqueued_ts, trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street,
                 city, state, zip, lat, long, city_pop, job, dob, unix_time, merch_lat, merch_long, is_fraud) = 1
),
stored AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS step_no, is_fraud, amt FROM csv_facts
    UNION ALL
    SELECT unnest(if(read_in = 2, [2, 4, 5], [5])), is_fraud, amt
    FROM kept ANTI JOIN csv_facts USING (trans_num)
    WHERE trans_num IS NOT NULL
)
SELECT step_no, is_fraud, count(*) AS txn_count, coalesce(sum(amt) FILTER (NOT isnan(amt)), 0) AS total_amount,
       (SELECT count(*) FROM arrivals WHERE read_in = step_no) AS messages_read
FROM stored
GROUP BY step_no, is_fraud
