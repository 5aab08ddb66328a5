-- Each row of `messages` with its JSON object, that object's typed fields, and the names of the mistyped ones.
-- `number` is the amount's text, for the caller to cast to its own precision.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM messages),
kinds AS (SELECT *, CASE WHEN json_valid(text) THEN json_type(text) END AS kind FROM texts),
objects AS (
    SELECT *, CASE WHEN kind = 'OBJECT' THEN text END AS body,
           CASE WHEN payload IS NULL OR kind = 'NULL' THEN 'null_payload'
                WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed' END AS unreadable
    FROM kinds
),
strings AS (
    SELECT *, json_keys(body) AS names,
           -- The number is quoted first, since DuckDB would read it as a double and lose digits.
           regexp_replace(body, '("amount"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') ->> '/amount' AS amount_text,
           map_from_entries([(name, json_extract_string(body, '/' || name)) FOR name IN json_keys(body)
                             IF json_type(body, '/' || name) = 'VARCHAR']) AS string
    FROM objects
),
typed AS (
    SELECT *,
           string['event_id'] AS event_id,
           CASE WHEN regexp_full_match(string['timestamp'],
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(string['timestamp'] AS TIMESTAMPTZ) END AS timestamp,
           string['customer_id'] AS customer_id,
           CASE WHEN regexp_full_match(amount_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN amount_text END AS number,
           string['currency'] AS currency,
           string['from_account'] AS from_account,
           string['to_account'] AS to_account,
           string['transaction_type'] AS transaction_type,
           string['device_id'] AS device_id,
           string['ip_address'] AS ip_address,
           string['location'] AS location,
           string['authentication_method'] AS authentication_method,
           CASE WHEN json_type(body, '/is_international') = 'BOOLEAN'
                THEN json_extract_string(body, '/is_international') = 'true' END AS is_international,
           string['source_platform'] AS source_platform,
           string['fraud_status'] AS fraud_status,
           string['fraud_detection_reason'] AS fraud_detection_reason
    FROM strings
)
SELECT * EXCLUDE (text, kind, string), try_cast(number AS DECIMAL(19, 4)) AS amount,
       [name FOR name IN names IF json_type(body, '/' || name) <> 'NULL' AND CASE name
            WHEN 'timestamp' THEN timestamp IS NULL
            WHEN 'amount' THEN try_cast(number AS DECIMAL(19, 4)) IS NULL
            WHEN 'is_international' THEN is_international IS NULL
            ELSE string[name] IS NULL END] AS mistyped,
       ['event_id', 'timestamp', 'customer_id', 'amount', 'currency', 'from_account', 'to_account', 'transaction_type',
        'device_id', 'ip_address', 'location', 'authentication_method', 'is_international', 'source_platform'
       ] AS raw_fields,
       raw_fields || ['fraud_status', 'fraud_detection_reason'] AS scored_fields
FROM typed
