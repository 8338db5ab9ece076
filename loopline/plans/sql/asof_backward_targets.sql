WITH p AS (SELECT detector_id, time, max(speed) AS speed FROM detector_readings GROUP BY ALL),
bk AS (SELECT t.target_id, t.detector_id, t.target_time, p.time AS before_time, p.speed AS before_speed
       FROM lookup_targets t ASOF LEFT JOIN p ON p.detector_id = t.detector_id AND p.time <= t.target_time),
fw AS (SELECT t.target_id, p.time AS after_time, p.speed AS after_speed
       FROM lookup_targets t ASOF LEFT JOIN p ON p.detector_id = t.detector_id AND p.time >= t.target_time)
SELECT target_id, detector_id, target_time, before_time, before_speed FROM bk
