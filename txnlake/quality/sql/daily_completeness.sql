SELECT trans_date, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
       count(*) FILTER (is_fraud = 1 AND days_late > 0) AS late_frauds,
       avg((days_late <= 0)::INT) AS same_day_share,
       avg((days_late <= 1)::INT) AS next_day_share,
       avg((days_late <= 7)::INT) AS week_later_share
FROM (SELECT *, event_enqueued_ts::DATE - trans_date AS days_late FROM first_live)
WHERE trans_num IS NOT NULL AND trans_date IS NOT NULL
GROUP BY ALL
