-- Unusable archived responses, once per payload, with the first reason that applies.
WITH p AS (SELECT DISTINCT * FROM rate_payloads)
SELECT payload_id, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT json_valid(body) THEN 'malformed_json'
            WHEN json_type(body, '$.rates') IS DISTINCT FROM 'OBJECT' OR json_array_length(json_keys(body, '$.rates')) = 0 THEN 'empty_rates'
            WHEN upper(trim(body ->> '$.base')) IS DISTINCT FROM 'EUR' THEN 'wrong_base' END AS reason
FROM p
WHERE reason IS NOT NULL
