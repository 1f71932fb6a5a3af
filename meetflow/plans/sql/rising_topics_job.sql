WITH mentions AS (
  SELECT CAST(r.log_ts AS DATE) AS day, c.country_name, t.topic.topic_name AS topic
  FROM rsvp_records r
  JOIN country_codes c ON c.country_code = r."group".group_country
  CROSS JOIN UNNEST(r."group".group_topics) AS t(topic)
  WHERE c.country_name IS NOT NULL AND t.topic.topic_name IS NOT NULL
),
daily AS (SELECT day, country_name, topic, count(*) AS mentions FROM mentions GROUP BY ALL),
totals AS (SELECT day, country_name, sum(mentions) AS total FROM daily GROUP BY ALL),
compared AS (
  SELECT
    d.*,
    coalesce((SELECT sum(e.mentions) FROM daily e
              WHERE e.country_name = d.country_name AND e.topic = d.topic
                AND e.day BETWEEN d.day - 7 AND d.day - 1), 0) AS earlier_mentions,
    t.total,
    (SELECT sum(e.total) FROM totals e
     WHERE e.country_name = d.country_name AND e.day BETWEEN d.day - 7 AND d.day - 1) AS earlier_total
  FROM daily d JOIN totals t USING (day, country_name)
)
SELECT
  day,
  country_name,
  row_number() OVER (
    PARTITION BY day, country_name
    ORDER BY mentions * earlier_total - earlier_mentions * total DESC, encode(topic) DESC
  ) AS rank,
  topic,
  mentions,
  CAST(earlier_mentions AS BIGINT) AS earlier_mentions,
  mentions / total AS share,
  earlier_mentions / earlier_total AS earlier_share
FROM compared
WHERE earlier_total > 0 AND mentions * earlier_total > earlier_mentions * total
QUALIFY rank <= 10
