WITH all_facts AS (
    SELECT false AS was_streamed, cc_num, merchant, amt, is_fraud FROM csv_facts
    UNION ALL
    SELECT true, cc_num, merchant, amt, is_fraud
    FROM message_silver ANTI JOIN csv_facts USING (trans_num)
    WHERE trans_num IS NOT NULL
),
categories AS (
    SELECT merchant, category FROM csv_silver
    QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY trans_ts, trans_num) = 1
)
SELECT category, is_fraud, count(*) AS txn_count, count(*) FILTER (was_streamed) AS streamed_txns,
       count(*) FILTER (known.cc_num IS NULL) AS unknown_card_txns,
       coalesce(sum(amt) FILTER (NOT isnan(amt)), 0) AS total_amount
FROM all_facts
LEFT JOIN categories USING (merchant)
LEFT JOIN (SELECT DISTINCT cc_num FROM csv_silver) known ON known.cc_num = all_facts.cc_num
GROUP BY ALL
