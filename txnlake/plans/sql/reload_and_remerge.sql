SELECT step_no, step_name, count(origin) AS fact_rows, count(*) FILTER (is_fraud = 1) AS fraud_rows,
       coalesce(sum(amt), 0) AS total_amount,
       CASE WHEN step_no = 3 THEN 0 WHEN step_name = 'merge' THEN count(*) FILTER (origin = 'stream') END AS inserted_rows
FROM (VALUES (1, 'load'), (2, 'merge'), (3, 'merge'), (4, 'load'), (5, 'merge')) steps (step_no, step_name)
LEFT JOIN merged ON step_name = 'merge' OR origin = 'batch'
GROUP BY step_no, step_name
