WITH bad_numbers AS (
    SELECT line_id FROM csv_cells
    WHERE is_bound AND text IS NOT NULL
      AND (name IN ('zip', 'city_pop', 'is_fraud') AND try_cast(whole AS INT) IS NULL
           OR name IN ('cc_num', 'unix_time') AND whole IS NULL
           OR name IN ('amt', 'lat', 'long', 'merch_lat', 'merch_long') AND number IS NULL)
),
judged AS (
    SELECT line_id, file_name,
           CASE WHEN len(cells) <> len(names) OR is_unclosed THEN 'cell_count'
                WHEN line_id IN (SELECT line_id FROM bad_numbers) THEN 'bad_number'
                WHEN trans_num IS NULL THEN 'no_id'
                WHEN trans_ts IS NULL THEN 'bad_time'
                WHEN amt IS NULL OR amt <= 0 THEN 'bad_amount' END AS reason,
           line_text
    FROM csv_lines JOIN csv_bronze USING (line_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
