WITH filled AS (
    SELECT file_name, column_no, count(*) AS cells,
           CASE WHEN count(try_cast(whole AS INT)) = count(*) THEN 'int'
                WHEN count(whole) = count(*) THEN 'bigint'
                WHEN count(number) = count(*) THEN 'double'
                WHEN bool_and(is_time AND length(text) = 10) THEN 'date'
                WHEN bool_and(is_time) THEN 'timestamp' END AS type
    FROM (SELECT *, regexp_matches(text, '^\d{4}-\d\d-\d\d') AND try_cast(text AS TIMESTAMP) IS NOT NULL AS is_time
          FROM csv_cells)
    WHERE text IS NOT NULL
    GROUP BY ALL
)
SELECT file_name, column_no::INT AS column_no, raw_name,
       CASE WHEN raw_name NOT IN ('', 'Unnamed: 0', '_c0')
            THEN regexp_replace(raw_name, '[ ,;{}()\n\t=]', '_', 'g') END AS stored_name,
       coalesce(cells, 0) AS filled_cells, coalesce(type, 'string') AS inferred_type
FROM (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS raw_name FROM csv_headers)
LEFT JOIN filled USING (file_name, column_no)
