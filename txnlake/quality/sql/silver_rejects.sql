WITH judged AS (
    SELECT row_id, trans_num, amt, is_fraud,
           CASE WHEN row_id > min(row_id) OVER copies THEN 'duplicate'
                WHEN amt IS NULL OR amt <= 0 THEN 'bad_amount'
                WHEN cc_num IS NULL THEN 'no_card'
                WHEN merchant IS NULL THEN 'no_merchant' END AS reason,
           min(row_id) OVER copies AS first_row_id
    FROM history
    WINDOW copies AS (PARTITION BY trans_num)
)
SELECT *, first_row_id NOT IN (SELECT row_id FROM facts) AS transaction_lost FROM judged WHERE reason IS NOT NULL
