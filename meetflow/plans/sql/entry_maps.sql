WITH kept AS (
  SELECT date_trunc('hour', timezone('UTC', r.log_ts)) AS h, c.country_name
  FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
  WHERE c.country_name IS NOT NULL)
SELECT h AS hour_start, country_name, MAP([country_name], [count(*)]) AS map_item
FROM kept GROUP BY h, country_name
