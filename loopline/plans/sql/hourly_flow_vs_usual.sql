WITH h AS (SELECT time - to_microseconds(((epoch_us(time) % 3600000000) + 3600000000) % 3600000000) AS bucket, detector_id,
                  CAST(sum(CAST(flow AS DECIMAL(38,10))) AS DOUBLE) / count(flow) AS avg_flow
           FROM detector_readings WHERE flow IS NOT NULL GROUP BY ALL),
u AS (SELECT detector_id, epoch_us(bucket) % 86400000000 AS of_day, list(avg_flow ORDER BY avg_flow) AS flows FROM h GROUP BY ALL),
m AS (SELECT detector_id, of_day, len(flows) AS days, (flows[(len(flows) + 1) // 2] + flows[len(flows) // 2 + 1]) / 2 AS usual_flow FROM u)
SELECT bucket, h.detector_id, days, avg_flow, usual_flow, CASE WHEN usual_flow <> 0 THEN avg_flow / usual_flow END AS ratio
FROM h JOIN m ON m.detector_id = h.detector_id AND of_day = epoch_us(bucket) % 86400000000
