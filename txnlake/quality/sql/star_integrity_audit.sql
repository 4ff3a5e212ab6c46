WITH failures AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (trans_num IS NULL) AS null_id,
           count(*) FILTER (copies > 1) AS repeated_id,
           count(*) FILTER (customer_key IS NULL) AS null_customer_key,
           count(*) FILTER (merchant_key IS NULL) AS null_merchant_key,
           count(*) FILTER (date_key IS NULL) AS null_date_key,
           count(*) FILTER (date_key IS NOT NULL AND trans_date IS NULL) AS dangling_date_key,
           count(*) FILTER (amt IS NULL OR amt <= 0) AS bad_amount,
           count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS bad_label
    FROM (SELECT *, count(*) OVER (PARTITION BY trans_num) AS copies FROM gold) LEFT JOIN dates USING (date_key)
)
SELECT check_name, failed_rows, checked_rows
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME check_name VALUE failed_rows)
