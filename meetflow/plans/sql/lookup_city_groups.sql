WITH view AS (
WITH kept AS (
    SELECT r.log_ts, r.rsvp_id, r."group".group_city AS group_city, CAST(r."group".group_id AS VARCHAR) AS group_id,
           r."group".group_name AS group_name
    FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
    WHERE r."group".group_city IS NOT NULL AND r."group".group_id IS NOT NULL),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_city, group_id ORDER BY log_ts DESC, rsvp_id DESC NULLS LAST) AS rk FROM kept)
  SELECT group_city, group_id, group_name FROM ranked WHERE rk = 1)
SELECT * FROM view WHERE group_city IN (SELECT group_city FROM event_snapshot WHERE group_city IS NOT NULL)
ORDER BY group_city, group_id
