WITH ext AS (SELECT detector_id, min(time) AS lo, max(time) AS hi FROM detector_readings GROUP BY 1),
w AS (SELECT w.window_id, w.detector_id, coalesce(w.start_time, ext.lo) AS s, coalesce(w.end_time, ext.hi) AS e
      FROM report_windows w LEFT JOIN ext ON ext.detector_id = w.detector_id),
m AS (SELECT w.window_id, r.* FROM w JOIN detector_readings r
      ON r.detector_id = w.detector_id AND r.time >= w.s AND r.time <= w.e)
SELECT window_id, detector_id, time, flow, speed, occupancy FROM m WHERE flow IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_id
    ORDER BY flow DESC, time ASC, speed DESC NULLS LAST, occupancy DESC NULLS LAST) = 1
