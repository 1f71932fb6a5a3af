WITH hours AS (
  SELECT date_trunc('hour', timezone('UTC', log_ts)) AS h FROM rsvp_records)
SELECT h AS hour_start, h + INTERVAL 1 HOUR AS hour_end, count(*) AS rsvp_count
FROM hours GROUP BY h
HAVING h + INTERVAL 1 HOUR <= (SELECT max(timezone('UTC', log_ts)) FROM rsvp_records) - INTERVAL 1 MINUTE
