-- Each response once, with the reason for rejecting it or else its payload.
WITH outer_value AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS sent FROM responses
), outer_text AS (
    SELECT *, json_type(sent) = 'VARCHAR' AS body_wrapped,
           CASE WHEN body_wrapped THEN json_extract_string(sent, '$') ELSE sent END AS unwrapped
    FROM outer_value
), envelopes AS (
    SELECT *, CASE WHEN json_valid(unwrapped) THEN unwrapped END AS envelope FROM outer_text
), inner_text AS (
    SELECT *, json_type(envelope, '$.returndata') = 'VARCHAR' AS returndata_wrapped,
           json_extract_string(envelope, '$.returndata') AS returndata
    FROM envelopes
), payloads AS (
    SELECT *, CASE WHEN json_valid(returndata) THEN returndata END AS payload FROM inner_text
)
SELECT response_id, run_id, fetched_at, reg_code, energy_type, time_value, body, body_wrapped,
       returndata_wrapped, payload,
       CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_answer'
            WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN envelope IS NULL THEN 'body_not_json'
            WHEN json_type(envelope) <> 'OBJECT' THEN 'body_not_object'
            WHEN returndata_wrapped AND payload IS NULL THEN 'returndata_not_json'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'returndata_not_object'
       END AS reason
FROM payloads
