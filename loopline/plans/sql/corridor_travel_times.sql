WITH p AS (SELECT DISTINCT detector_id, lane_id FROM detectors WHERE lane_id IS NOT NULL),
s AS (SELECT lane_id, time - to_microseconds(((epoch_us(time) % 3600000000) + 3600000000) % 3600000000) AS hour, CAST(sum(CAST(speed AS DECIMAL(38,10))) AS DOUBLE) / count(speed) AS lane_speed
      FROM detector_readings JOIN p USING (detector_id) WHERE speed > 0 GROUP BY ALL),
c AS (SELECT DISTINCT corridor_id, lane_ids FROM corridors),
e AS (SELECT corridor_id, unnest(lane_ids) AS lane_id, generate_subscripts(lane_ids, 1) AS place FROM c),
h AS (SELECT DISTINCT corridor_id, hour FROM e JOIN s USING (lane_id)),
t AS (SELECT e.corridor_id, h.hour, e.place, s.lane_speed,
             CASE WHEN l.length > 0 AND coalesce(s.lane_speed, l.speed_limit) > 0 THEN l.length / coalesce(s.lane_speed, l.speed_limit) END AS driven,
             CASE WHEN l.length > 0 AND l.speed_limit > 0 THEN l.length / l.speed_limit END AS free
      FROM e JOIN h USING (corridor_id) LEFT JOIN s ON s.lane_id = e.lane_id AND s.hour = h.hour
      LEFT JOIN (SELECT DISTINCT lane_id, length, speed_limit FROM lanes) l ON l.lane_id = e.lane_id)
SELECT corridor_id, hour, CAST(count(*) AS INT) AS entries, CAST(count(lane_speed) AS INT) AS measured_entries,
       list_reduce(list(driven ORDER BY place), lambda a, b: a + b) AS travel_seconds,
       list_reduce(list(free ORDER BY place), lambda a, b: a + b) AS free_flow_seconds
FROM t GROUP BY ALL
