SELECT time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000) AS bucket, detector_id, count(*) AS readings,
       CAST(sum(CAST(flow AS DECIMAL(38,10))) AS DOUBLE) / count(flow) AS avg_flow,
       min(flow) AS min_flow, max(flow) AS max_flow,
       CAST(sum(CAST(speed AS DECIMAL(38,10))) AS DOUBLE) / count(speed) AS avg_speed,
       min(speed) AS min_speed, max(speed) AS max_speed,
       CAST(sum(CAST(occupancy AS DECIMAL(38,10))) AS DOUBLE) / count(occupancy) AS avg_occupancy,
       max(occupancy) AS max_occupancy, CAST(sum(nVehEntered) AS BIGINT) AS total_vehicles
FROM detector_readings GROUP BY ALL
