SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM rsvp_raw
WHERE ("timestamp", "partition", "offset") = (
  SELECT ("timestamp", "partition", "offset") FROM rsvp_raw
  ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1)
