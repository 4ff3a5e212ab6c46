SELECT if(row_id IS NULL, l.trans_date, h.trans_date) AS trans_date,
       count(*) FILTER (arrival_id IS NULL) AS history_only, count(*) FILTER (row_id IS NULL) AS live_only,
       count(*) FILTER (row_id IS NOT NULL AND arrival_id IS NOT NULL AND h.amt IS NOT DISTINCT FROM l.amt) AS matched,
       count(*) FILTER (row_id IS NOT NULL AND arrival_id IS NOT NULL AND h.amt IS DISTINCT FROM l.amt) AS mismatched,
       coalesce(sum(h.amt), 0) AS history_amount, coalesce(sum(l.amt), 0) AS live_amount
FROM first_history h FULL JOIN first_live l USING (trans_num)
WHERE trans_num IS NOT NULL
GROUP BY 1
