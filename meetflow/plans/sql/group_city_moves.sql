WITH pairs AS (
  SELECT DISTINCT CAST(r."group".group_id AS VARCHAR) AS group_id, r."group".group_city AS group_city
  FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
  WHERE r."group".group_id IS NOT NULL AND r."group".group_city IS NOT NULL)
SELECT group_id, list(group_city ORDER BY group_city) AS cities, count(*) AS city_count
FROM pairs GROUP BY group_id HAVING count(*) >= 2
