WITH runs AS (
    SELECT file_name, if(row_number() OVER (ORDER BY file_name) <= ceil(count(*) OVER () / 2), 1, 2) AS run_no
    FROM csv_headers
)
SELECT file_name, run_no, count(line_id) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_rows,
       coalesce(sum(amt), 0) AS total_amount
FROM runs LEFT JOIN (SELECT * FROM csv_lines JOIN csv_bronze USING (line_id)) USING (file_name)
GROUP BY ALL
