WITH journeys AS (
    SELECT *, lag(struct_pack(trans_num, trans_ts, merch_lat, merch_long))
                  OVER (PARTITION BY cc_num ORDER BY trans_ts, trans_num) AS before
    FROM timed_facts
    WHERE abs(merch_lat) <= 90 AND abs(merch_long) <= 180
)
SELECT trans_num, cc_num, trans_ts, is_fraud, before.trans_num AS previous_trans_num,
       2 * 6371 * asin(sqrt(least(1, sin(radians(merch_lat - before.merch_lat) / 2) ^ 2
           + cos(radians(merch_lat)) * cos(radians(before.merch_lat))
             * sin(radians(merch_long - before.merch_long) / 2) ^ 2))) AS distance_km,
       (epoch_us(trans_ts) - epoch_us(before.trans_ts)) // 1000000 AS gap_seconds,
       distance_km * 3600 / nullif(gap_seconds, 0) AS speed_kmh
FROM journeys
WHERE distance_km > 100 AND distance_km > 900 * gap_seconds / 3600
