WITH v AS (SELECT time, detector_id, nVehContrib, flow, occupancy, speed, length, nVehEntered, count(*) AS c
           FROM detector_readings GROUP BY ALL)
SELECT detector_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) AS BIGINT) - count(*) AS repeats
FROM v GROUP BY detector_id
