WITH RECURSIVE frauds AS (SELECT * FROM timed_facts WHERE is_fraud = 1),
links AS (SELECT DISTINCT a.cc_num AS one, b.cc_num AS other FROM frauds a JOIN frauds b USING (merchant, trans_date)),
reached AS (
    SELECT one AS cc_num, one AS start FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, start FROM reached JOIN links ON one = cc_num
),
rings AS (SELECT cc_num, min(start) AS ring_id FROM reached GROUP BY ALL)
SELECT cc_num, count(*) AS fraud_txns, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_cards,
       sum(sum(amt)) OVER (PARTITION BY ring_id) AS ring_amount
FROM frauds JOIN rings USING (cc_num)
GROUP BY cc_num, ring_id
