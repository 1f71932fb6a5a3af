WITH members AS (
  SELECT DISTINCT member.member_id AS member_id, "group".group_id AS group_id
  FROM rsvp_records
  WHERE member.member_id IS NOT NULL AND "group".group_id IS NOT NULL
),
sizes AS (SELECT group_id, count(*) AS size FROM members GROUP BY group_id),
shared AS (
  SELECT a.group_id, b.group_id AS related_group_id, count(*) AS shared_members
  FROM members a JOIN members b ON a.member_id = b.member_id AND a.group_id <> b.group_id
  GROUP BY ALL
),
scored AS (
  SELECT s.*, s.shared_members / (a.size + b.size - s.shared_members) AS similarity
  FROM shared s
  JOIN sizes a ON a.group_id = s.group_id
  JOIN sizes b ON b.group_id = s.related_group_id
)
SELECT
  group_id,
  row_number() OVER (PARTITION BY group_id ORDER BY similarity DESC, related_group_id) AS rank,
  related_group_id,
  shared_members,
  similarity
FROM scored
QUALIFY rank <= 10
