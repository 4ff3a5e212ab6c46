WITH victims AS (
    SELECT merchant, cc_num, count(*) OVER (PARTITION BY merchant) AS cards
    FROM (SELECT DISTINCT merchant, cc_num FROM facts WHERE is_fraud = 1)
)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, count(*) AS shared_cards, a.cards AS cards_a,
       b.cards AS cards_b, count(*) / (a.cards + b.cards - count(*)) AS overlap
FROM victims a JOIN victims b ON a.cc_num = b.cc_num AND a.merchant < b.merchant
GROUP BY a.merchant, b.merchant, a.cards, b.cards
HAVING count(*) >= 2
