SELECT DISTINCT c.country_name, r."group".group_city AS group_city
FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
WHERE r."group".group_city IS NOT NULL
  AND c.country_name = (SELECT country_name FROM country_codes WHERE country_code = 'us')
ORDER BY group_city
