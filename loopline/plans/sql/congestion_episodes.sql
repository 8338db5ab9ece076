WITH p AS (SELECT DISTINCT detector_id, lane_id FROM detectors WHERE lane_id IS NOT NULL),
s AS (SELECT lane_id, time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000) AS bucket, CAST(sum(CAST(speed AS DECIMAL(38,10))) AS DOUBLE) / count(speed) AS lane_speed
      FROM detector_readings JOIN p USING (detector_id) WHERE speed >= 0 GROUP BY ALL),
c AS (SELECT s.* FROM s JOIN (SELECT DISTINCT lane_id, speed_limit FROM lanes) USING (lane_id) WHERE lane_speed < 0.5 * speed_limit),
f AS (SELECT *, bucket - lag(bucket) OVER (PARTITION BY lane_id ORDER BY bucket) IS DISTINCT FROM INTERVAL 5 MINUTE AS starts FROM c),
n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY lane_id ORDER BY bucket) AS episode FROM f)
SELECT lane_id, min(bucket) AS start_time, max(bucket) + INTERVAL 5 MINUTE AS end_time, count(*) AS buckets, min(lane_speed) AS min_speed
FROM n GROUP BY lane_id, episode
