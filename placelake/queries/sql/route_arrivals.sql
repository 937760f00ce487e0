SELECT event_id, event_time, source,
       CASE WHEN NOT is_valid THEN 'rejected'
            WHEN source = 'catalogue' THEN 'catalogue'
            WHEN source = 'entity' THEN 'skip'
            WHEN source IN (SELECT dataset FROM spec_dataset WHERE collection <> '') THEN 'dataset'
            ELSE 'skip' END AS route,
       is_valid AND row_number() OVER (PARTITION BY source ORDER BY event_time DESC, event_id DESC) = 1 AS is_latest
FROM {{parse_arrivals}} JOIN (SELECT DISTINCT event_id, event_time FROM arrival_event) USING (event_id)
