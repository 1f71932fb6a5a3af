SELECT timezone('UTC', r.log_ts) AS log_ts, r.rsvp_id, r.event.event_id, r."group".group_id, c.country_code, c.country_name
FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
