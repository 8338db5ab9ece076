WITH p AS (SELECT detector_id, time, max(speed) AS speed FROM detector_readings GROUP BY ALL),
q AS (SELECT detector_id, time, lag(time) OVER w AS prev_time, lag(speed) OVER w AS prev_speed
      FROM p WINDOW w AS (PARTITION BY detector_id ORDER BY time))
SELECT r.detector_id, r.time, r.speed, q.prev_time, q.prev_speed,
       (epoch_us(r.time) - epoch_us(q.prev_time)) / 1e6 AS elapsed_seconds
FROM detector_readings r JOIN q ON q.detector_id = r.detector_id AND q.time = r.time
