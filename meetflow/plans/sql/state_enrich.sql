SELECT timezone('UTC', r.log_ts) AS log_ts, r.rsvp_id, r."group".group_id, r."group".group_state, s.state_name
FROM rsvp_records r JOIN us_states s ON r."group".group_state = s.code
WHERE r."group".group_country = 'us'
