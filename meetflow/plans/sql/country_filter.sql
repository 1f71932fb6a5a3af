SELECT timezone('UTC', log_ts) AS log_ts, rsvp_id, event.event_id, "group".group_id, "group".group_state
FROM rsvp_records
WHERE "group".group_country = 'us'
