SELECT detector_id, DATE '1970-01-01' + CAST((epoch_us(time) - (((epoch_us(time) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS day,
       time, flow, speed, occupancy
FROM detector_readings WHERE flow IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY detector_id, day
    ORDER BY flow DESC, time ASC, speed DESC NULLS LAST, occupancy DESC NULLS LAST) = 1
