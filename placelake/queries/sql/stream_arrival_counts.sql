SELECT (r.event_time AT TIME ZONE 'UTC')::DATE AS day, route, count(*) AS deliveries,
       count(DISTINCT event_id) AS events, count(DISTINCT source) AS sources
FROM arrival_event JOIN {{route_arrivals}} r USING (event_id)
GROUP BY ALL
