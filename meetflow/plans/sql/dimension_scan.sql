SELECT 'country' AS kind, country_code AS code, country_name AS name FROM country_codes
UNION ALL
SELECT 'state' AS kind, code, state_name AS name FROM us_states
