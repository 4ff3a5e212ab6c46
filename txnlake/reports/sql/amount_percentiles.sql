SELECT category, is_fraud, n AS txn_count, amounts[1] AS min_amount,
       amounts[(25 * n + 99) // 100] AS p25, amounts[(50 * n + 99) // 100] AS p50, amounts[(75 * n + 99) // 100] AS p75,
       amounts[(95 * n + 99) // 100] AS p95, amounts[(99 * n + 99) // 100] AS p99, amounts[n] AS max_amount
FROM (SELECT category, is_fraud, count(*) AS n, list(amt ORDER BY amt) AS amounts FROM facts GROUP BY ALL)
