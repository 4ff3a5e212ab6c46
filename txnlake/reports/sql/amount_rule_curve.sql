WITH used AS (SELECT floor(amt) AS threshold, amt, is_fraud FROM facts WHERE is_fraud IN (0, 1))
SELECT threshold, count(*) OVER flagged AS flagged_txns, (sum(is_fraud) OVER flagged)::BIGINT AS caught_frauds,
       sum(if(is_fraud = 1, amt, 0)) OVER flagged AS caught_amount, caught_frauds / flagged_txns AS hit_rate,
       caught_frauds / nullif(sum(is_fraud) OVER (), 0) AS recall
FROM used
WINDOW flagged AS (ORDER BY threshold DESC)
QUALIFY row_number() OVER (PARTITION BY threshold) = 1
