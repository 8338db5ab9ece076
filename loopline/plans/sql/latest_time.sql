SELECT max(time) AS latest_time FROM detector_readings
