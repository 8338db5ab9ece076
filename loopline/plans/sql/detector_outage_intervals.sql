WITH t AS (SELECT DISTINCT detector_id, time FROM detector_readings),
g AS (SELECT detector_id, lag(time) OVER (PARTITION BY detector_id ORDER BY time) AS outage_start, time AS outage_end FROM t)
SELECT detector_id, outage_start, outage_end, (epoch_us(outage_end) - epoch_us(outage_start)) / 1000000.0 AS outage_seconds, freq
FROM g JOIN (SELECT DISTINCT detector_id, freq FROM detectors) USING (detector_id)
WHERE freq > 0 AND (epoch_us(outage_end) - epoch_us(outage_start)) / 1000000.0 > 3 * freq
