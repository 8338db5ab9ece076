SELECT detector_id, count(*) AS readings FROM detector_readings
GROUP BY detector_id ORDER BY detector_id COLLATE "C"
