SELECT detector_id, min(time) AS min_time, max(time) AS max_time
FROM detector_readings GROUP BY detector_id
