WITH fields AS (
    SELECT unnest(['card_history', 'card_live']) AS table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM card_history)
),
cells AS (
    SELECT table_name, column_name, position, text
    FROM (SELECT COLUMNS(* EXCLUDE (event_enqueued_ts))::VARCHAR FROM deliveries)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
)
SELECT table_name, column_name, count(position) AS row_count, count(position) - count(text) AS null_count,
       count(DISTINCT if(NOT is_text AND text = '-0.0', '0.0', text)) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(text, ' ') = '') END AS blank_count,
       (max(length(text)) FILTER (is_text))::INT AS max_length,
       min(try_cast(text AS DOUBLE)) FILTER (NOT is_text AND text <> 'nan') AS min_value,
       max(try_cast(text AS DOUBLE)) FILTER (NOT is_text AND text <> 'nan') AS max_value
FROM fields LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
