WITH view AS (
  WITH kept AS (
    SELECT r.log_ts, r.rsvp_id, r.event, r."group", c.country_name
    FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
    WHERE r.event.event_id IS NOT NULL),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event.event_id ORDER BY log_ts DESC, rsvp_id DESC NULLS LAST) AS rk FROM kept)
  SELECT event.event_id AS event_id, event.event_name AS event_name,
         strftime(make_timestamp(CAST(floor(event."time" / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time,
         CASE WHEN "group".group_topics IS NULL THEN NULL
              ELSE list_transform("group".group_topics, lambda x: x.topic_name) END AS topics,
         "group".group_name AS group_name, country_name, "group".group_city AS group_city
  FROM ranked WHERE rk = 1)
SELECT coalesce(s.event_id, v.event_id) AS event_id,
       CASE WHEN s.event_id IS NULL THEN 'insert'
            WHEN v.event_id IS NULL THEN 'keep'
            WHEN s.event_name IS NOT DISTINCT FROM v.event_name
             AND s.event_time IS NOT DISTINCT FROM v.event_time
             AND s.topics IS NOT DISTINCT FROM v.topics
             AND s.group_name IS NOT DISTINCT FROM v.group_name
             AND s.country_name IS NOT DISTINCT FROM v.country_name
             AND s.group_city IS NOT DISTINCT FROM v.group_city THEN 'same'
            ELSE 'update' END AS change
FROM event_snapshot s FULL OUTER JOIN view v ON s.event_id = v.event_id
