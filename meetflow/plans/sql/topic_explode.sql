SELECT timezone('UTC', log_ts) AS log_ts, rsvp_id, event.event_id, "group".group_id, t.topic_name AS topic
FROM (SELECT *, unnest("group".group_topics) AS t FROM rsvp_records)
