WITH records AS (
  SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS ts, batch_id FROM rsvp_raw),
batches AS (
  SELECT batch_id, max(ts) AS batch_max FROM records GROUP BY batch_id),
marks AS (
  SELECT batch_id,
         max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM batches)
SELECT r.batch_id, count(*) AS dropped
FROM records r JOIN marks m USING (batch_id)
WHERE m.watermark IS NOT NULL AND date_trunc('hour', r.ts) + INTERVAL 1 HOUR <= m.watermark
GROUP BY r.batch_id
