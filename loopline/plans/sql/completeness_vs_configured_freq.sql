WITH d AS (
  SELECT detector_id, DATE '1970-01-01' + CAST((epoch_us(time) - (((epoch_us(time) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS day,
         count(DISTINCT time) AS distinct_times,
         (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS span
  FROM detector_readings GROUP BY ALL)
SELECT d.detector_id, d.day, d.distinct_times,
       CASE WHEN c.freq > 0 THEN CAST(floor(d.span / c.freq) AS BIGINT) + 1 END AS expected,
       d.distinct_times / (CASE WHEN c.freq > 0 THEN CAST(floor(d.span / c.freq) AS BIGINT) + 1 END) * 100.0 AS completeness_pct
FROM d JOIN detectors c ON c.detector_id = d.detector_id
