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
  FROM ranked WHERE rk = 1),
kept AS (
  SELECT CAST(r."group".group_id AS VARCHAR) AS group_id, r.event.event_id AS event_id
  FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
  WHERE r."group".group_id IS NOT NULL),
busiest AS (
  SELECT group_id FROM kept GROUP BY group_id ORDER BY count(*) DESC, group_id ASC LIMIT 1)
SELECT * FROM view
WHERE event_id IN (SELECT event_id FROM kept WHERE group_id = (SELECT group_id FROM busiest) AND event_id IS NOT NULL)
