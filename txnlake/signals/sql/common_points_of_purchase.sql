WITH visits AS (
    SELECT *, min(trans_ts) FILTER (is_fraud = 1) OVER (PARTITION BY cc_num) AS first_fraud,
           trans_ts < first_fraud AND trans_ts >= first_fraud - INTERVAL 14 DAY AS exposes
    FROM timed_facts
    QUALIFY is_fraud = 0
)
SELECT merchant, count(DISTINCT cc_num) FILTER (exposes) AS exposed_cards, count(DISTINCT cc_num) AS visiting_cards,
       exposed_cards / visiting_cards AS exposed_share,
       min(trans_ts) FILTER (exposes) AS first_exposure, max(trans_ts) FILTER (exposes) AS last_exposure
FROM visits
GROUP BY merchant
HAVING exposed_cards > 0
