WITH r AS (SELECT detector_id, count(*) AS n FROM detector_readings GROUP BY 1),
t AS (SELECT detector_id, count(*) AS n FROM lookup_targets GROUP BY 1),
s AS (SELECT coalesce(r.detector_id, t.detector_id) AS detector_id,
             coalesce(r.n, 0) AS readings, coalesce(t.n, 0) AS targets
      FROM r FULL OUTER JOIN t ON r.detector_id = t.detector_id)
SELECT s.* FROM s WHERE s.detector_id NOT IN (SELECT detector_id FROM detectors)
