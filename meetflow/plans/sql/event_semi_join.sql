SELECT * FROM event_snapshot
WHERE event_id IN (SELECT event.event_id FROM rsvp_records WHERE event.event_id IS NOT NULL)
