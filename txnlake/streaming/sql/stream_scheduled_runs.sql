WITH reads AS (
    SELECT trans_num,
           CASE WHEN event_enqueued_ts < '2024-03-10' THEN 1 WHEN event_enqueued_ts < '2024-03-20' THEN 2 ELSE 3 END AS run
    FROM live
),
ids AS (SELECT trans_num, min(run) AS run FROM reads GROUP BY ALL),
new_ids AS (SELECT * FROM ids SEMI JOIN streamed USING (trans_num))
SELECT run_no,
       (SELECT count(*) FROM reads WHERE run = run_no) AS rows_read,
       (SELECT count(*) FROM ids WHERE run = run_no) AS silver_added,
       (SELECT count(*) FROM new_ids WHERE run = run_no) AS facts_added,
       (SELECT count(*) FROM facts) + (SELECT count(*) FROM new_ids WHERE run <= run_no) AS fact_rows
FROM (VALUES (1), (2), (3)) runs (run_no)
