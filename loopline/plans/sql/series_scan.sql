WITH c AS (SELECT detector_id, count(*) AS n FROM detector_readings GROUP BY detector_id),
b AS (SELECT detector_id FROM c ORDER BY n DESC, detector_id COLLATE "C" LIMIT 1)
SELECT r.* FROM detector_readings r WHERE r.detector_id = (SELECT detector_id FROM b)
