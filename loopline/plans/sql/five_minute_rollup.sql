SELECT time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000) AS bucket, detector_id,
       CAST(sum(CAST(flow AS DECIMAL(38,10))) AS DOUBLE) / count(flow) AS avg_flow,
       max(flow) AS max_flow, CAST(sum(nVehEntered) AS BIGINT) AS total_vehicles
FROM detector_readings GROUP BY ALL
