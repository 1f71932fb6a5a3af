WITH entries AS (
  SELECT date_trunc('hour', timezone('UTC', r.log_ts)) AS h, s.state_name, t.topic_name AS topic
  FROM (SELECT *, unnest("group".group_topics) AS t FROM rsvp_records) r
  JOIN us_states s ON r."group".group_state = s.code
  WHERE r."group".group_country = 'us' AND t.topic_name IS NOT NULL),
placed AS (
  SELECT h + to_hours(1 - i) AS window_start, state_name, topic
  FROM entries CROSS JOIN (SELECT range AS i FROM range(3))),
sets AS (
  SELECT window_start, state_name, list(DISTINCT topic ORDER BY topic) AS topics FROM placed GROUP BY window_start, state_name)
SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end,
       list(MAP([state_name], [topics]) ORDER BY state_name) AS statistics
FROM sets GROUP BY window_start
