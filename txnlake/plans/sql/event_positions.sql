-- The published events without their bodies, whose spelling is open.
SELECT row_id, row_number() OVER (ORDER BY unix_time, trans_num, row_id) - 1 AS seq, seq // 50 AS batch_no,
       CASE WHEN unix_time BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(unix_time * 1000000) END AS enqueued_time
FROM history
