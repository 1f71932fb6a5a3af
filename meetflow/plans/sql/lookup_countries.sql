SELECT DISTINCT c.country_name
FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
WHERE c.country_name IS NOT NULL
