SELECT r.event.event_id AS event_id,
       count(*) AS rsvp_count,
       count(CASE WHEN r.response = 'yes' THEN 1 END) AS yes_count,
       count(DISTINCT r.member.member_id) AS member_count
FROM rsvp_records r JOIN country_codes c ON r."group".group_country = c.country_code
WHERE r.event.event_id IS NOT NULL
GROUP BY r.event.event_id
