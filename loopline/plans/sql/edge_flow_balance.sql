WITH counts AS (SELECT detector_id, time, max(nVehEntered) AS vehicles FROM detector_readings
                WHERE nVehEntered IS NOT NULL GROUP BY ALL),
detector_hours AS (SELECT detector_id, to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS hour,
                          sum(vehicles) AS vehicles, count(*) AS times
                   FROM counts GROUP BY ALL),
lane_hours AS (SELECT lane_id, hour, sum(vehicles) / count(*) AS vehicles, min(times * freq / 3600) AS coverage
               FROM detector_hours JOIN detectors USING (detector_id) GROUP BY ALL),
stretch_hours AS (SELECT edge_id, hour, list_reduce(list(vehicles ORDER BY vehicles), lambda a, b: a + b) AS vehicles,
                         count(*) AS lanes, min(coverage) AS coverage
                  FROM lane_hours JOIN lanes USING (lane_id) GROUP BY ALL),
entries AS (SELECT corridor_id, unnest(lane_ids) AS lane_id, generate_subscripts(lane_ids, 1) AS place FROM corridors),
stretches AS (SELECT corridor_id, place, edge_id FROM entries JOIN lanes USING (lane_id)),
pairs AS (SELECT DISTINCT b.edge_id, a.edge_id AS previous_edge_id
          FROM stretches a JOIN stretches b ON a.corridor_id = b.corridor_id AND b.place = a.place + 1
          WHERE a.edge_id <> b.edge_id)
SELECT p.edge_id, p.previous_edge_id, b.hour, b.vehicles, a.vehicles AS previous_vehicles,
       b.vehicles - a.vehicles AS difference, b.lanes, a.lanes AS previous_lanes, b.coverage, a.coverage AS previous_coverage
FROM pairs p JOIN stretch_hours b ON b.edge_id = p.edge_id
JOIN stretch_hours a ON a.edge_id = p.previous_edge_id AND a.hour = b.hour
