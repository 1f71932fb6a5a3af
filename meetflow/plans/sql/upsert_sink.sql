WITH ranked AS (
  SELECT "group".group_id AS group_id, "group".group_name AS group_name,
         row_number() OVER (PARTITION BY "group".group_id ORDER BY log_ts DESC, rsvp_id DESC NULLS LAST) AS rk
  FROM rsvp_records WHERE "group".group_id IS NOT NULL)
SELECT group_id, group_name FROM ranked WHERE rk = 1
