SELECT merchant, period, count(DISTINCT cc_num) AS cards
FROM (SELECT *, unnest([strftime(trans_ts, '%Y-%m'), 'all']) AS period FROM typed)
WHERE cc_num IS NOT NULL AND merchant IS NOT NULL AND trans_ts IS NOT NULL
GROUP BY ALL
