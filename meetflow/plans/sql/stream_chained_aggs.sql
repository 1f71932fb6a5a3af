WITH exploded AS (
  SELECT timezone('UTC', r.log_ts) AS ts, c.country_name, t.topic_name AS topic
  FROM (SELECT *, unnest("group".group_topics) AS t FROM rsvp_records) r
  JOIN country_codes c ON r."group".group_country = c.country_code
  WHERE c.country_name IS NOT NULL),
placed AS (
  SELECT date_trunc('hour', ts) + to_hours(1 - i) AS window_start, country_name, topic
  FROM exploded CROSS JOIN (SELECT range AS i FROM range(6))
  WHERE topic IS NOT NULL),
counts AS (
  SELECT window_start, country_name, topic, count(*) AS n FROM placed GROUP BY window_start, country_name, topic),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, country_name ORDER BY n DESC, topic DESC) AS rk FROM counts)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, country_name, topic, n AS topic_count
FROM ranked
WHERE rk = 1
  AND window_start + INTERVAL 6 HOUR <= (SELECT max(ts) FROM exploded) + INTERVAL 1 HOUR - INTERVAL 1 MINUTE
