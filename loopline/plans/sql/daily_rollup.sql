SELECT time - to_microseconds((((epoch_us(time) - 0) % 86400000000) + 86400000000) % 86400000000) AS bucket, detector_id,
       count(*) AS readings,
       CAST(sum(CAST(flow AS DECIMAL(38,10))) AS DOUBLE) / count(flow) AS avg_flow,
       max(flow) AS max_flow, min(flow) AS min_flow, CAST(sum(nVehEntered) AS BIGINT) AS total_vehicles
FROM detector_readings GROUP BY ALL
