SELECT round_no, round_no * (SELECT count(*) FROM live) AS bronze_rows,
       (SELECT count(*) FROM first_live) AS silver_rows, (SELECT count(*) FROM merged) AS fact_rows,
       if(round_no = 1, (SELECT count(*) FROM streamed), 0) AS inserted_rows
FROM (VALUES (1), (2)) passes (round_no)
