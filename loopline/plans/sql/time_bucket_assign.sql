SELECT detector_id, time, time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000) AS bucket FROM detector_readings
