SELECT DISTINCT date_trunc('minute', timezone('UTC', log_ts)) AS minute_ts,
       CAST(hour(timezone('UTC', log_ts)) AS VARCHAR) || ':' || CAST(minute(timezone('UTC', log_ts)) AS VARCHAR) AS label
FROM rsvp_records
