WITH copies AS (SELECT * EXCLUDE (position, event_enqueued_ts) FROM deliveries WHERE trans_num IS NOT NULL),
variants AS (SELECT DISTINCT * EXCLUDE (table_name) FROM copies),
cells AS (SELECT trans_num, cell.id, cell.key, cell.value FROM variants, json_each(to_json(variants)) AS cell),
differences AS (
    SELECT trans_num, string_agg(key, ',' ORDER BY id) AS differing_fields, max(variants) AS variant_count
    FROM (SELECT trans_num, id, key, count(*) AS variants FROM cells GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY ALL
)
SELECT trans_num, count(*) FILTER (table_name = 'card_history') AS history_rows,
       count(*) FILTER (table_name = 'card_live') AS live_rows, variant_count, differing_fields
FROM copies JOIN differences USING (trans_num)
GROUP BY ALL
