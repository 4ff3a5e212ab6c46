SELECT DISTINCT cc_num, f.trans_num AS fraud_trans_num, f.trans_ts AS fraud_ts, c.trans_num, c.trans_ts,
                (epoch_us(c.trans_ts) - epoch_us(f.trans_ts)) // 1000000 AS gap_seconds
FROM card_events f JOIN card_events c USING (cc_num)
WHERE f.is_fraud = 1 AND c.trans_num <> f.trans_num AND c.trans_ts BETWEEN f.trans_ts AND f.trans_ts + INTERVAL 1 HOUR
