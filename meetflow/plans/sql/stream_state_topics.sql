WITH exploded AS (
  SELECT timezone('UTC', r.log_ts) AS ts, s.state_name, t.topic_name AS topic
  FROM (SELECT *, unnest("group".group_topics) AS t FROM rsvp_records) r
  JOIN us_states s ON r."group".group_state = s.code
  WHERE r."group".group_country = 'us'),
placed AS (
  SELECT date_trunc('hour', ts) + to_hours(1 - i) AS window_start, state_name, topic
  FROM exploded CROSS JOIN (SELECT range AS i FROM range(3))
  WHERE topic IS NOT NULL)
SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, state_name, list(DISTINCT topic ORDER BY topic) AS topics
FROM placed GROUP BY window_start, state_name
HAVING window_start + INTERVAL 3 HOUR <= (SELECT max(ts) FROM exploded) + INTERVAL 1 HOUR - INTERVAL 1 MINUTE
