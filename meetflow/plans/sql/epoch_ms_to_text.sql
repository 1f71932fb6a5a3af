SELECT DISTINCT event."time" AS time_ms,
       strftime(make_timestamp(CAST(floor(event."time" / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time
FROM rsvp_records
WHERE event."time" IS NOT NULL
