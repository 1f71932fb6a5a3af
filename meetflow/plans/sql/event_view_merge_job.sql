WITH view AS (
  SELECT * FROM (
    SELECT r.event.event_id AS event_id, r.event.event_name AS event_name,
           strftime(make_timestamp(CAST(floor(r.event."time" / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time,
           CASE WHEN r."group".group_topics IS NULL THEN NULL
                ELSE list_transform(r."group".group_topics, lambda x: x.topic_name) END AS topics,
           r."group".group_name AS group_name, c.country_name, r."group".group_city AS group_city,
           row_number() OVER (PARTITION BY r.event.event_id ORDER BY r.log_ts DESC, r.rsvp_id DESC NULLS LAST) AS rk
    FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
    WHERE r.event.event_id IS NOT NULL)
  WHERE rk = 1)
SELECT event_id, event_name, event_time, topics, group_name, country_name, group_city FROM view
UNION ALL
SELECT * FROM event_snapshot WHERE event_id NOT IN (SELECT event_id FROM view)
