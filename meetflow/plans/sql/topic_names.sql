SELECT timezone('UTC', log_ts) AS log_ts, rsvp_id,
       CASE WHEN "group".group_topics IS NULL THEN NULL
            ELSE list_transform("group".group_topics, lambda x: x.topic_name) END AS topic_names
FROM rsvp_records
