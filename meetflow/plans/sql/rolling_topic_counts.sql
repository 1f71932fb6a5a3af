WITH entries AS (
  SELECT date_trunc('hour', timezone('UTC', r.log_ts)) AS h, c.country_name, t.topic_name AS topic
  FROM (SELECT *, unnest("group".group_topics) AS t FROM rsvp_records) r
  JOIN country_codes c ON r."group".group_country = c.country_code
  WHERE c.country_name IS NOT NULL AND t.topic_name IS NOT NULL),
placed AS (
  SELECT h + to_hours(1 - i) AS window_start, country_name, topic
  FROM entries CROSS JOIN (SELECT range AS i FROM range(6)))
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, country_name, topic, count(*) AS topic_sum
FROM placed GROUP BY window_start, country_name, topic
