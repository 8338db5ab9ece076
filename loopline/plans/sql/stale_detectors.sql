WITH a AS (SELECT max(epoch_us(time)) AS hi FROM detector_readings),
l AS (SELECT detector_id, max(time) AS last_time FROM detector_readings GROUP BY detector_id)
SELECT detector_id, last_time, (a.hi - epoch_us(last_time)) / 1e6 AS stale_seconds
FROM l, a WHERE epoch_us(last_time) < a.hi - 14400000000
