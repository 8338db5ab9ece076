WITH RECURSIVE p AS (SELECT DISTINCT detector_id, lane_id FROM detectors WHERE lane_id IS NOT NULL),
s AS (SELECT lane_id, time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS bucket, CAST(sum(CAST(speed AS DECIMAL(38,10))) AS DOUBLE) / count(speed) AS lane_speed
      FROM detector_readings JOIN p USING (detector_id) WHERE speed >= 0 GROUP BY ALL),
c AS (SELECT s.*, edge_id FROM s JOIN (SELECT DISTINCT lane_id, edge_id, speed_limit FROM lanes) USING (lane_id) WHERE lane_speed < 0.5 * speed_limit),
f AS (SELECT *, bucket - lag(bucket) OVER (PARTITION BY lane_id ORDER BY bucket) IS DISTINCT FROM INTERVAL 5 MINUTE AS starts FROM c),
n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY lane_id ORDER BY bucket) AS episode FROM f),
e AS MATERIALIZED (SELECT row_number() OVER (ORDER BY min(bucket), lane_id) AS id, lane_id, edge_id, min(bucket) AS s, max(bucket) + INTERVAL 5 MINUTE AS t, count(*) AS buckets
                   FROM n GROUP BY lane_id, edge_id, episode),
follows AS (SELECT DISTINCT lane_ids[i] AS x, lane_ids[i + 1] AS y FROM (SELECT lane_ids, unnest(range(1, len(lane_ids))) AS i FROM corridors)),
links AS MATERIALIZED (SELECT a.id AS x, b.id AS y FROM e a JOIN e b ON a.s < b.t AND b.s < a.t
                       WHERE a.edge_id = b.edge_id OR (a.lane_id, b.lane_id) IN (FROM follows) OR (b.lane_id, a.lane_id) IN (FROM follows)),
reached AS (SELECT id AS origin, id FROM e UNION SELECT origin, y FROM reached JOIN links ON id = x),
jams AS (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
SELECT o.lane_id AS origin_lane_id, o.s AS start_time, max(e.t) AS end_time, count(*) AS episodes, count(DISTINCT e.lane_id) AS lanes, CAST(5 * sum(e.buckets) AS BIGINT) AS congested_minutes
FROM jams JOIN e USING (id) JOIN e o ON o.id = jams.origin GROUP BY o.lane_id, o.s
