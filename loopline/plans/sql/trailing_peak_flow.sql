WITH a AS (SELECT max(epoch_us(time)) AS hi FROM detector_readings),
w AS (SELECT r.* FROM detector_readings r, a
      WHERE epoch_us(r.time) BETWEEN a.hi - 14400000000 AND a.hi AND flow IS NOT NULL)
SELECT detector_id, time, flow, speed, occupancy FROM w
QUALIFY row_number() OVER (PARTITION BY detector_id
    ORDER BY flow DESC, time ASC, speed DESC NULLS LAST, occupancy DESC NULLS LAST) = 1
