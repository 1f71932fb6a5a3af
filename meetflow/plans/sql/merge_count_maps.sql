WITH kept AS (
  SELECT date_trunc('hour', timezone('UTC', r.log_ts)) AS h, c.country_name
  FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
  WHERE c.country_name IS NOT NULL),
placed AS (
  SELECT h + to_hours(1 - i) AS window_start, country_name
  FROM kept CROSS JOIN (SELECT range AS i FROM range(6))),
counts AS (
  SELECT window_start, country_name, count(*) AS n FROM placed GROUP BY window_start, country_name)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end,
       list(MAP([country_name], [n]) ORDER BY country_name) AS statistics
FROM counts GROUP BY window_start
