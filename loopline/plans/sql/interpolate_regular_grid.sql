WITH p AS (SELECT detector_id, time, max(speed) AS speed FROM detector_readings GROUP BY ALL),
e AS (SELECT detector_id, epoch_us(min(time)) AS lo, epoch_us(max(time)) AS hi FROM p GROUP BY 1),
t AS (SELECT detector_id, to_timestamp(unnest(generate_series(lo + ((-lo % 60000000) + 60000000) % 60000000, hi - ((hi % 60000000) + 60000000) % 60000000, 60000000)) / 1000000) AS target_time FROM e),
bk AS (SELECT t.detector_id, t.target_time, p.time AS before_time, p.speed AS before_speed
       FROM t ASOF LEFT JOIN p ON p.detector_id = t.detector_id AND p.time <= t.target_time),
fw AS (SELECT t.detector_id, t.target_time, p.time AS after_time, p.speed AS after_speed
       FROM t ASOF LEFT JOIN p ON p.detector_id = t.detector_id AND p.time >= t.target_time),
j AS (SELECT bk.detector_id, bk.target_time, bk.before_time, bk.before_speed, fw.after_time, fw.after_speed, CASE WHEN before_time = target_time THEN NULL
            WHEN before_speed IS NOT NULL AND after_speed IS NOT NULL AND after_time > before_time
            THEN CAST(epoch_us(target_time) - epoch_us(before_time) AS DOUBLE) / CAST(epoch_us(after_time) - epoch_us(before_time) AS DOUBLE) END AS ratio
      FROM bk JOIN fw USING (detector_id, target_time))
SELECT detector_id, target_time AS grid_time,
       CASE WHEN before_time = target_time THEN before_speed
            WHEN ratio IS NOT NULL THEN before_speed + (after_speed - before_speed) * ratio END AS speed_estimate
FROM j
