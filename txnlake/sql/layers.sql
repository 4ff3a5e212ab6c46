-- The pipeline's layers in DuckDB's SQL, over views named after the four feeds.
-- Every file in the packages' sql folders is a query on these definitions. Times are UTC.
WITH deliveries AS (
    SELECT 'card_history' AS table_name, row_id AS position, * EXCLUDE (row_id) FROM card_history
    UNION ALL BY NAME
    SELECT 'card_live' AS table_name, arrival_id AS position,
           * EXCLUDE (arrival_id) REPLACE (make_timestamp(epoch_us(event_enqueued_ts)) AS event_enqueued_ts)
    FROM card_live
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trans_date_trans_time, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?Z?)?)?')
                THEN try_cast(trans_date_trans_time AS TIMESTAMP) END AS trans_ts,
           CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN try_cast(dob AS DATE) END AS birth_date,
           hour(trans_ts)::INT AS trans_hour,
           trans_ts::DATE AS trans_date,
           strftime(trans_ts, '%Y%m%d')::INT AS date_key,
           floor((trans_date - birth_date) / 365.25)::BIGINT AS customer_age,
           concat_ws(' ', first, last) AS full_name
    FROM deliveries
),
history AS (SELECT position AS row_id, * FROM typed WHERE table_name = 'card_history'),
live AS (SELECT position AS arrival_id, * FROM typed WHERE table_name = 'card_live'),
first_history AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY row_id) = 1),
first_live AS (SELECT * FROM live QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY arrival_id) = 1),
silver AS (SELECT * FROM first_history WHERE amt > 0),

-- The star schema of the history, and the live feed merged into it.
-- Surrogate keys are stated for dimensions in which no two digests start alike. Customer keys need the
-- lake's secret in the variable key_secret.
facts AS (SELECT * FROM silver WHERE cc_num IS NOT NULL AND merchant IS NOT NULL),
timed_facts AS (SELECT * FROM facts WHERE trans_ts IS NOT NULL),
streamed AS (SELECT * FROM first_live ANTI JOIN facts USING (trans_num) WHERE trans_num IS NOT NULL),
merged AS (SELECT 'batch' AS origin, * FROM facts UNION ALL BY NAME SELECT 'stream' AS origin, * FROM streamed),
customers AS (
    SELECT cc_num, full_name, gender, birth_date AS dob, customer_age, job, street, city, state, zip,
           coalesce(('0x' || md5(coalesce(getvariable('key_secret'), '') || cc_num)[:13])::BIGINT, 0) * 256 AS customer_key
    FROM (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY trans_ts, trans_num) = 1)
),
merchants AS (
    SELECT merchant, category, coalesce(('0x' || md5(merchant)[:13])::BIGINT, 0) * 256 AS merchant_key
    FROM (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY trans_ts, trans_num) = 1)
),
dates AS (
    SELECT DISTINCT trans_date, date_key, year(trans_date)::INT AS year, month(trans_date)::INT AS month,
                    day(trans_date)::INT AS day, dayname(trans_date) AS day_of_week
    FROM silver
),
gold AS (
    SELECT origin, trans_num, customer_key, merchant_key, date_key, trans_ts, trans_hour, amt,
           lat, long, merch_lat, merch_long, is_fraud, c.cc_num, m.merchant
    FROM merged f
    LEFT JOIN customers c ON f.cc_num = c.cc_num
    LEFT JOIN merchants m ON f.merchant = m.merchant
),
profiles AS (
    SELECT cc_num, trans_ts, min(struct_pack(street, city, state, zip, job)) AS profile
    FROM typed
    WHERE COLUMNS(['cc_num', 'trans_ts', 'street', 'city', 'state', 'zip', 'job']) IS NOT NULL
    GROUP BY ALL
),
versions AS (
    SELECT cc_num, (row_number() OVER in_order)::INT AS version_no, profile.*, trans_ts AS valid_from,
           lead(trans_ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
    FROM (SELECT * FROM profiles QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY cc_num ORDER BY trans_ts))
    WINDOW in_order AS (PARTITION BY cc_num ORDER BY trans_ts)
),
card_events AS (SELECT * FROM live WHERE cc_num IS NOT NULL AND trans_num IS NOT NULL AND trans_ts IS NOT NULL),

-- The CSV exports.
csv_records AS (
    SELECT *,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           regexp_full_match(line_text, '(("([^"]|"")*"|[^",][^,]*)?,)*"([^"]|"")*') AS is_unclosed,
           [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line_text || if(is_unclosed, '",', ','), '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM card_csv_lines
    WHERE line_text <> ''
),
csv_headers AS (SELECT file_name, cells AS names FROM csv_records WHERE is_header),
csv_lines AS (SELECT * FROM csv_records JOIN csv_headers USING (file_name) WHERE NOT is_header),
csv_cells AS (
    SELECT line_id, file_name, column_no, names[column_no] AS name, nullif(cells[column_no], '') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(text AS DOUBLE) END AS number,
           column_no = list_position(names, name) AS is_bound
    FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM csv_lines)
),

-- The broker messages.
messages AS (
    SELECT message_id, body, make_timestamp(epoch_us(enqueued_time)) AS enqueued_time,
           try(decode(body)) AS json_text,
           coalesce(try(json_type(json_text)) = 'OBJECT', false) AS is_object
    FROM card_messages
),
message_entries AS (
    SELECT message_id, enqueued_time, entry.key AS name, entry.value ->> '$' AS text,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(entry.type)
                WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
                ELSE 'decimal' END AS value_type,
           CASE WHEN value_type = 'integer' THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN value_type IN ('integer', 'decimal') THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT DISTINCT message_id, enqueued_time, if(is_object, json_text, '{}') AS object FROM messages),
         json_each(object) AS entry
    QUALIFY row_number() OVER (PARTITION BY message_id, entry.key ORDER BY entry.id DESC) = 1
),
field_types AS (
    SELECT column_name AS name, column_type FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM card_history)
),
findings AS (
    SELECT message_id,
           bool_or(value_type <> 'null' AND CASE column_type
               WHEN 'VARCHAR' THEN value_type <> 'string'
               WHEN 'DOUBLE' THEN value_type NOT IN ('integer', 'decimal')
               WHEN 'BIGINT' THEN whole IS NULL
               ELSE try_cast(whole AS INT) IS NULL END) AS has_wrong_type,
           bool_or(name = 'trans_num' AND text <> '') AS has_id
    FROM message_entries JOIN field_types USING (name)
    GROUP BY ALL
),
dead_letters AS (
    SELECT DISTINCT message_id, enqueued_time,
           CASE WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty'
                WHEN NOT is_object THEN 'not_an_object'
                WHEN has_wrong_type THEN 'wrong_type'
                WHEN has_id IS NOT TRUE THEN 'no_id' END AS reason,
           body
    FROM messages LEFT JOIN findings USING (message_id)
    WHERE reason IS NOT NULL
),

-- The 22 fields of each CSV line and each message.
parsed AS (
    SELECT feed, id,
           f['trans_date_trans_time'].text AS trans_date_trans_time, f['cc_num'].whole AS cc_num,
           f['merchant'].text AS merchant, f['category'].text AS category, f['amt'].number AS amt,
           f['first'].text AS first, f['last'].text AS last, f['gender'].text AS gender,
           f['street'].text AS street, f['city'].text AS city, f['state'].text AS state,
           try_cast(f['zip'].whole AS INT) AS zip, f['lat'].number AS lat, f['long'].number AS long,
           try_cast(f['city_pop'].whole AS INT) AS city_pop, f['job'].text AS job, f['dob'].text AS dob,
           f['trans_num'].text AS trans_num, f['unix_time'].whole AS unix_time,
           f['merch_lat'].number AS merch_lat, f['merch_long'].number AS merch_long,
           try_cast(f['is_fraud'].whole AS INT) AS is_fraud,
           CASE WHEN regexp_full_match(trans_date_trans_time, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?Z?)?)?')
                THEN try_cast(trans_date_trans_time AS TIMESTAMP) END AS trans_ts
    FROM (
        SELECT feed, id, map_from_entries(list((name, struct_pack(text, whole, number)))) AS f
        FROM (SELECT 'csv' AS feed, line_id AS id, name, text, whole, number FROM csv_cells WHERE is_bound
              UNION ALL
              SELECT 'json', message_id, name, text, whole, number FROM message_entries)
        GROUP BY ALL
    )
),
csv_bronze AS (SELECT id AS line_id, * EXCLUDE (feed, id) FROM parsed WHERE feed = 'csv'),
csv_silver AS (
    SELECT * FROM (
        SELECT * FROM csv_bronze
        QUALIFY row_number() OVER (
            PARTITION BY trans_num
            ORDER BY trans_ts, trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street,
                     city, state, zip, lat, long, city_pop, job, dob, unix_time, merch_lat, merch_long, is_fraud,
                     line_id) = 1
    )
    WHERE amt > 0
),
csv_facts AS (SELECT * FROM csv_silver WHERE cc_num IS NOT NULL AND merchant IS NOT NULL),
message_bronze AS (
    SELECT message_id, p.* EXCLUDE (feed, id), enqueued_time AS event_enqueued_ts
    FROM messages LEFT JOIN (SELECT * FROM parsed WHERE feed = 'json') p ON id = message_id
),
message_silver AS (
    SELECT * FROM message_bronze QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY message_id) = 1
)
