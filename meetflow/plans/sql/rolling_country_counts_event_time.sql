WITH kept AS (
  SELECT date_trunc('hour', timezone('UTC', r.log_ts)) AS h, c.country_name
  FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
  WHERE c.country_name IS NOT NULL),
placed AS (
  SELECT h - to_hours(i) AS window_start, country_name
  FROM kept CROSS JOIN (SELECT range AS i FROM range(6)))
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, country_name, count(*) AS rsvp_count
FROM placed GROUP BY window_start, country_name
