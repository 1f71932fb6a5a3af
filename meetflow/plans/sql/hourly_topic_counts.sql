WITH entries AS (
  SELECT date_trunc('hour', timezone('UTC', r.log_ts)) AS h, c.country_name, t.topic_name AS topic
  FROM (SELECT *, unnest("group".group_topics) AS t FROM rsvp_records) r
  JOIN country_codes c ON r."group".group_country = c.country_code
  WHERE c.country_name IS NOT NULL AND t.topic_name IS NOT NULL)
SELECT h AS hour_start, h + INTERVAL 1 HOUR AS hour_end, country_name, topic, count(*) AS topic_count
FROM entries GROUP BY h, country_name, topic
