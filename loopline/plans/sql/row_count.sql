SELECT count(*) AS original_count FROM detector_readings
