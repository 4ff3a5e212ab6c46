SELECT trans_num, count(*) AS delivery_count,
       trans_num IN (SELECT trans_num FROM history WHERE trans_num IS NOT NULL) AS is_known
FROM live
WHERE trans_num IS NOT NULL
GROUP BY trans_num
