WITH c AS (SELECT DATE '1970-01-01' + CAST((epoch_us(time) - (((epoch_us(time) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS chunk_date, * FROM detector_readings)
SELECT chunk_date, to_timestamp(epoch(chunk_date)) AS chunk_start, to_timestamp(epoch(chunk_date + 1)) AS chunk_end,
       count(*) AS rows, count(DISTINCT detector_id) AS detectors, min(time) AS min_time, max(time) AS max_time
FROM c GROUP BY chunk_date
