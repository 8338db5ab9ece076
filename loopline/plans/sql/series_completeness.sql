SELECT detector_id, count(*) AS total_points,
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS span_seconds,
       CASE WHEN max(time) > min(time)
            THEN count(*) / ((epoch_us(max(time)) - epoch_us(min(time))) / 1e6) END AS points_per_second
FROM detector_readings GROUP BY detector_id
