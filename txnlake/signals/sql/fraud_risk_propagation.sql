WITH RECURSIVE ends AS (
    SELECT 'card' AS node_type, cc_num::VARCHAR AS node, merchant AS neighbour, is_fraud FROM facts
    UNION ALL SELECT 'merchant', merchant, cc_num::VARCHAR, is_fraud FROM facts
),
nodes AS (SELECT node_type, node, count(*) FILTER (is_fraud = 1) / count(*) AS base_risk FROM ends GROUP BY ALL),
steps AS (
    SELECT 0 AS step, node_type, node, base_risk, base_risk AS risk FROM nodes
    UNION ALL
    SELECT before.step + 1, n.node_type, n.node, n.base_risk, 0.2 * n.base_risk + 0.8 * avg(before.risk)
    FROM nodes n
    JOIN ends e ON e.node_type = n.node_type AND e.node = n.node
    JOIN steps before ON before.node = e.neighbour AND before.node_type <> n.node_type
    WHERE before.step < 10
    GROUP BY before.step, n.node_type, n.node, n.base_risk
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 10
