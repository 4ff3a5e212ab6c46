WITH spellings AS (
    SELECT merchant, merchant_key AS own_key, count(row_id) AS facts_before, count(*) FILTER (is_fraud = 1) AS frauds
    FROM merchants LEFT JOIN facts USING (merchant)
    WHERE merchant IS NOT NULL
    GROUP BY ALL
),
grouped AS (
    SELECT *, first_value(merchant) OVER name AS surviving_merchant, first_value(own_key) OVER name AS merchant_key,
           sum(facts_before) OVER name AS all_facts, sum(frauds) OVER name AS all_frauds
    FROM spellings
    WINDOW name AS (PARTITION BY lower(trim(merchant, ' ')) ORDER BY facts_before DESC, merchant
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT merchant, surviving_merchant, merchant_key, facts_before,
       if(own_key = merchant_key, all_facts, 0)::BIGINT AS facts_after,
       if(own_key = merchant_key, all_frauds, 0)::BIGINT AS frauds_after
FROM grouped
