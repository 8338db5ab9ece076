SELECT *, DATE '1970-01-01' + CAST((epoch_us(time) - (((epoch_us(time) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS chunk_date FROM detector_readings
