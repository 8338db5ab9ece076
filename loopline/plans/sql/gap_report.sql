WITH p AS (SELECT detector_id, time, max(speed) AS speed FROM detector_readings GROUP BY ALL),
g AS (SELECT detector_id, lag(time) OVER w AS prev_time, time AS curr_time,
             (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 AS gap_seconds,
             lag(speed) OVER w AS prev_speed, speed AS curr_speed
      FROM p WINDOW w AS (PARTITION BY detector_id ORDER BY time))
SELECT detector_id, CAST(row_number() OVER (PARTITION BY detector_id ORDER BY gap_seconds DESC, prev_time) AS INTEGER) AS gap_rank,
       prev_time, curr_time, prev_speed, curr_speed, gap_seconds, (prev_speed + curr_speed) / 2 AS suggested_fill
FROM g WHERE gap_seconds > 10
QUALIFY gap_rank <= 5
