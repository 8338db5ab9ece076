SELECT detector_id, DATE '1970-01-01' + CAST((epoch_us(time) - (((epoch_us(time) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS day,
       count(*) AS points, min(time) AS first_time, max(time) AS last_time,
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS span_seconds,
       CASE WHEN max(time) > min(time)
            THEN count(*) / ((epoch_us(max(time)) - epoch_us(min(time))) / 1e6) END AS points_per_second
FROM detector_readings GROUP BY ALL
