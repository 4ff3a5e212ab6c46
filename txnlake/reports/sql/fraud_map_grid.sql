WITH cells AS (
    SELECT floor(2 * merch_lat)::INT AS cell_y, floor(2 * merch_long)::INT AS cell_x, count(*) AS txn_count,
           count(*) FILTER (is_fraud = 1) AS fraud_txns, coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount
    FROM facts
    WHERE abs(merch_lat) <= 90 AND abs(merch_long) <= 180
    GROUP BY ALL
)
SELECT own.*, sum(near.txn_count)::BIGINT AS area_txns, sum(near.fraud_txns)::BIGINT AS area_frauds,
       sum(near.fraud_txns) / sum(near.txn_count) AS area_fraud_rate
FROM cells own JOIN cells near ON abs(own.cell_y - near.cell_y) <= 1 AND abs(own.cell_x - near.cell_x) <= 1
GROUP BY ALL
