SELECT merchant, count(*) AS deliveries FROM live WHERE merchant IS NOT NULL GROUP BY ALL
