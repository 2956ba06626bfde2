-- Records lacking a key, a payload or both, with the reason.
SELECT entry_id, route_key,
       CASE WHEN route_key IS NULL AND payload IS NULL THEN 'null key and payload'
            WHEN route_key IS NULL THEN 'null key' ELSE 'null payload' END AS reason
FROM routed_records WHERE route_key IS NULL OR payload IS NULL
