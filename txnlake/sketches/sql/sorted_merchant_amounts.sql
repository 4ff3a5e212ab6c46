SELECT merchant, list(amt ORDER BY amt) AS amounts FROM facts GROUP BY ALL
