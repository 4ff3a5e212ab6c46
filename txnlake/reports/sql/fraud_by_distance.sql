WITH distances AS (
    SELECT is_fraud,
           CASE WHEN abs(lat) <= 90 AND abs(merch_lat) <= 90 AND abs(long) <= 180 AND abs(merch_long) <= 180
                THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(merch_lat - lat) / 2) ^ 2
                     + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ^ 2)))
           END AS km
    FROM facts
)
SELECT list_max([edge FOR edge IN [0, 10, 25, 50, 100, 500, 2000] IF edge <= km]) AS from_km, count(*) AS txn_count,
       count(*) FILTER (is_fraud = 1) AS fraud_txns, fraud_txns / txn_count AS fraud_rate, avg(km) AS mean_km
FROM distances
GROUP BY 1
