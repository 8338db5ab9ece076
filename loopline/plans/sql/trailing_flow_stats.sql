WITH a AS (SELECT max(epoch_us(time)) AS hi FROM detector_readings),
w AS (SELECT r.* FROM detector_readings r, a WHERE epoch_us(r.time) BETWEEN a.hi - 14400000000 AND a.hi)
SELECT detector_id, count(*) AS records,
       CAST(sum(CAST(flow AS DECIMAL(38,10))) AS DOUBLE) / count(flow) AS avg_flow,
       max(flow) AS max_flow, min(flow) AS min_flow
FROM w GROUP BY detector_id
