SELECT r.* FROM detector_readings r LEFT JOIN (SELECT DISTINCT detector_id, freq FROM detectors) d USING (detector_id)
WHERE coalesce(occupancy BETWEEN 0 AND 100, true) AND NOT coalesce(freq > 0 AND abs(flow - nVehContrib * 3600.0 / freq) > 0.01, false)
QUALIFY row_number() OVER (PARTITION BY detector_id, time ORDER BY flow DESC NULLS LAST, speed DESC NULLS LAST, occupancy DESC NULLS LAST,
                           nVehContrib DESC NULLS LAST, nVehEntered DESC NULLS LAST, length DESC NULLS LAST) = 1
