WITH kept AS (SELECT * FROM silver UNION ALL BY NAME SELECT * FROM first_live WHERE amt > 0),
buckets AS (
    SELECT attribute, bucket, count(row_id) AS history_count, count(arrival_id) AS live_count
    FROM (SELECT row_id, arrival_id, unnest(['category', 'state', 'is_fraud', 'trans_hour', 'amount']) AS attribute,
                 unnest([category, state, is_fraud::VARCHAR, trans_hour::VARCHAR,
                         list_max([edge FOR edge IN [0, 10, 50, 100, 500, 1000] IF edge <= amt])::VARCHAR]) AS bucket
          FROM kept)
    GROUP BY ALL
),
drifts AS (
    SELECT *, (history_count + 1) / (sum(history_count) OVER same + count(*) OVER same) AS history_share,
           (live_count + 1) / (sum(live_count) OVER same + count(*) OVER same) AS live_share,
           (live_share - history_share) * ln(live_share / history_share) AS drift
    FROM buckets
    WINDOW same AS (PARTITION BY attribute)
)
SELECT *, sum(drift) OVER (PARTITION BY attribute) AS attribute_drift FROM drifts
