WITH entries AS (
  SELECT date_trunc('hour', timezone('UTC', r.log_ts)) AS h, s.state_name, t.topic_name AS topic
  FROM (SELECT *, unnest("group".group_topics) AS t FROM rsvp_records) r
  JOIN us_states s ON r."group".group_state = s.code
  WHERE r."group".group_country = 'us' AND t.topic_name IS NOT NULL)
SELECT h AS hour_start, h + INTERVAL 1 HOUR AS hour_end, state_name, list(DISTINCT topic ORDER BY topic) AS topics
FROM entries GROUP BY h, state_name
