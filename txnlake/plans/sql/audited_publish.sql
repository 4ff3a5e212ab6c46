WITH sizes AS (
    SELECT (SELECT count(*) FROM facts) AS loaded, (SELECT count(*) FROM merged) AS all_facts,
           (SELECT count(*) FROM customers) AS cards, (SELECT count(*) FROM merchants) AS shops,
           (SELECT count(*) FROM dates) AS days,
           count(*) FILTER (new_card OR new_shop OR new_day) AS unresolved,
           count(DISTINCT cc_num) FILTER (new_card) AS new_cards,
           count(DISTINCT merchant) FILTER (new_shop) AS new_shops,
           count(DISTINCT trans_date) FILTER (new_day) AS new_days
    FROM (
        SELECT s.*, s.cc_num IS NOT NULL AND c.cc_num IS NULL AS new_card,
               s.merchant IS NOT NULL AND m.merchant IS NULL AS new_shop,
               s.trans_date IS NOT NULL AND d.trans_date IS NULL AS new_day
        FROM streamed s
        LEFT JOIN customers c ON s.cc_num = c.cc_num
        LEFT JOIN merchants m ON s.merchant = m.merchant
        LEFT JOIN dates d ON s.trans_date = d.trans_date
    )
)
SELECT 1 AS candidate_no, loaded AS fact_rows, 0::BIGINT AS unresolved_facts, true AS published, loaded AS served_facts,
       cards AS served_customers, shops AS served_merchants, days AS served_dates
FROM sizes
UNION ALL SELECT 2, all_facts, unresolved, unresolved = 0, if(unresolved = 0, all_facts, loaded), cards, shops, days FROM sizes
UNION ALL SELECT 3, all_facts, 0, true, all_facts, cards + new_cards, shops + new_shops, days + new_days FROM sizes
