SELECT timezone('UTC', log_ts) AS "timestamp",
       event.event_id, event.event_name, event."time",
       "group".group_id, "group".group_country, "group".group_state, "group".group_city,
       CASE WHEN "group".group_topics IS NULL THEN NULL
            ELSE list_transform("group".group_topics, lambda x: x.topic_name) END AS topic_name,
       "group".group_name
FROM rsvp_records
