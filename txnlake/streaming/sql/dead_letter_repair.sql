WITH readings AS (
    SELECT message_id, name, text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text::DOUBLE END AS real,
           CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT)
                WHEN real = round(real) AND abs(real) < 2 ** 53 THEN real::BIGINT
                WHEN name = 'is_fraud' AND text IN ('true', 'false') THEN text::BOOLEAN::BIGINT END AS exact,
           text IS NULL OR text = 'NaN' OR CASE column_type
               WHEN 'VARCHAR' THEN true
               WHEN 'DOUBLE' THEN real IS NOT NULL
               WHEN 'BIGINT' THEN exact IS NOT NULL
               ELSE try_cast(exact AS INT) IS NOT NULL END AS is_readable
    FROM message_entries JOIN field_types USING (name) SEMI JOIN dead_letters USING (message_id)
),
repaired AS (
    SELECT message_id, map_from_entries(list((name, struct_pack(text, real, exact)))) AS f
    FROM readings GROUP BY ALL HAVING bool_and(is_readable)
)
SELECT message_id, f['trans_date_trans_time'].text AS trans_date_trans_time, f['cc_num'].exact AS cc_num,
       f['merchant'].text AS merchant, f['category'].text AS category, f['amt'].real AS amt,
       f['first'].text AS first, f['last'].text AS last, f['gender'].text AS gender,
       f['street'].text AS street, f['city'].text AS city, f['state'].text AS state,
       f['zip'].exact::INT AS zip, f['lat'].real AS lat, f['long'].real AS long,
       f['city_pop'].exact::INT AS city_pop, f['job'].text AS job, f['dob'].text AS dob,
       f['trans_num'].text AS trans_num, f['unix_time'].exact AS unix_time,
       f['merch_lat'].real AS merch_lat, f['merch_long'].real AS merch_long, f['is_fraud'].exact::INT AS is_fraud
FROM repaired
WHERE trans_num <> ''
