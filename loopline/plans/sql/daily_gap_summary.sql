WITH p AS (SELECT detector_id, time, max(speed) AS speed FROM detector_readings GROUP BY ALL),
g AS (SELECT detector_id, lag(time) OVER w AS prev_time, time AS curr_time,
             (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 AS gap_seconds,
             lag(speed) OVER w AS prev_speed, speed AS curr_speed
      FROM p WINDOW w AS (PARTITION BY detector_id ORDER BY time))
SELECT detector_id, DATE '1970-01-01' + CAST((epoch_us(prev_time) - (((epoch_us(prev_time) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS day,
       count(*) AS gaps, CAST(sum(CAST(gap_seconds AS DECIMAL(38,10))) AS DOUBLE) AS total_gap_seconds,
       max(gap_seconds) AS longest_gap_seconds
FROM g WHERE gap_seconds > 10 GROUP BY ALL
