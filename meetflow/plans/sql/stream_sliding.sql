WITH placed AS (
  SELECT date_trunc('hour', timezone('UTC', log_ts)) + to_hours(1 - i) AS window_start
  FROM rsvp_records CROSS JOIN (SELECT range AS i FROM range(6)))
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS rsvp_count
FROM placed GROUP BY window_start
HAVING window_start + INTERVAL 6 HOUR
       <= (SELECT max(timezone('UTC', log_ts)) FROM rsvp_records) + INTERVAL 1 HOUR - INTERVAL 1 MINUTE
