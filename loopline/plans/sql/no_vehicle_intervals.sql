SELECT detector_id, DATE '1970-01-01' + CAST((epoch_us(time) - (((epoch_us(time) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS day,
       count(*) AS readings, count(*) FILTER (WHERE speed = -1) AS no_vehicle,
       count(*) FILTER (WHERE speed IS NULL) AS null_speed,
       (count(*) FILTER (WHERE speed = -1)) / count(*) AS no_vehicle_share
FROM detector_readings GROUP BY ALL
