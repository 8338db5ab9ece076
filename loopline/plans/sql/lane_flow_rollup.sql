WITH r AS (SELECT time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000) AS bucket, detector_id,
                  CAST(sum(CAST(flow AS DECIMAL(38,10))) AS DOUBLE) / count(flow) AS avg_flow, sum(nVehEntered) AS vehicles
           FROM detector_readings GROUP BY ALL),
p AS (SELECT DISTINCT detector_id, lane_id FROM detectors WHERE lane_id IS NOT NULL)
SELECT bucket, lane_id, count(*) AS detectors,
       list_reduce(list(avg_flow ORDER BY avg_flow) FILTER (avg_flow IS NOT NULL), lambda a, b: a + b) AS total_flow,
       CAST(sum(vehicles) AS BIGINT) AS total_vehicles
FROM r JOIN p USING (detector_id) GROUP BY ALL
