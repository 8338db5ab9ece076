WITH v AS (SELECT time, detector_id, nVehContrib, flow, occupancy, speed, length, nVehEntered, count(*) AS c
           FROM detector_readings GROUP BY ALL)
SELECT detector_id, time, count(*) AS versions, CAST(sum(c) AS BIGINT) AS copies
FROM v GROUP BY detector_id, time HAVING count(*) >= 2
