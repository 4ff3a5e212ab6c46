SELECT cc_num, ln(count(*)) AS log_txns, ln(1 + avg(amt)) AS log_mean_amount,
       count(*) FILTER (trans_hour < 6) / count(*) AS night_share
FROM facts
GROUP BY ALL
