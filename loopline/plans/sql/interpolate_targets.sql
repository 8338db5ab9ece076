WITH p AS (SELECT detector_id, time, max(speed) AS speed FROM detector_readings GROUP BY ALL),
bk AS (SELECT t.target_id, t.detector_id, t.target_time, p.time AS before_time, p.speed AS before_speed
       FROM lookup_targets t ASOF LEFT JOIN p ON p.detector_id = t.detector_id AND p.time <= t.target_time),
fw AS (SELECT t.target_id, p.time AS after_time, p.speed AS after_speed
       FROM lookup_targets t ASOF LEFT JOIN p ON p.detector_id = t.detector_id AND p.time >= t.target_time),
j AS (SELECT bk.*, fw.after_time, fw.after_speed, CASE WHEN before_time = target_time THEN NULL
            WHEN before_speed IS NOT NULL AND after_speed IS NOT NULL AND after_time > before_time
            THEN CAST(epoch_us(target_time) - epoch_us(before_time) AS DOUBLE) / CAST(epoch_us(after_time) - epoch_us(before_time) AS DOUBLE) END AS ratio FROM bk JOIN fw ON fw.target_id = bk.target_id)
SELECT target_id, detector_id, target_time, before_time, before_speed, after_time, after_speed, ratio,
       CASE WHEN before_time = target_time THEN before_speed
            WHEN ratio IS NOT NULL THEN before_speed + (after_speed - before_speed) * ratio END AS estimate
FROM j
