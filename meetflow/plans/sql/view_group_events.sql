SELECT DISTINCT CAST(r."group".group_id AS VARCHAR) AS group_id, r.event.event_id AS event_id
FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
WHERE r."group".group_id IS NOT NULL AND r.event.event_id IS NOT NULL
