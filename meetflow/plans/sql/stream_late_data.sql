WITH records AS (
  SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS ts, batch_id FROM rsvp_raw),
batches AS (
  SELECT batch_id, max(ts) AS batch_max FROM records GROUP BY batch_id),
marks AS (
  SELECT batch_id,
         max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM batches),
counted AS (
  SELECT date_trunc('hour', r.ts) AS h
  FROM records r JOIN marks m USING (batch_id)
  WHERE m.watermark IS NULL OR date_trunc('hour', r.ts) + INTERVAL 1 HOUR > m.watermark)
SELECT h AS hour_start, h + INTERVAL 1 HOUR AS hour_end, count(*) AS record_count
FROM counted GROUP BY h
HAVING h + INTERVAL 1 HOUR <= (SELECT max(ts) FROM records) - INTERVAL 1 MINUTE
