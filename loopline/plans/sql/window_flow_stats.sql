WITH ext AS (SELECT detector_id, min(time) AS lo, max(time) AS hi FROM detector_readings GROUP BY 1),
w AS (SELECT w.window_id, w.detector_id, coalesce(w.start_time, ext.lo) AS s, coalesce(w.end_time, ext.hi) AS e
      FROM report_windows w LEFT JOIN ext ON ext.detector_id = w.detector_id),
m AS (SELECT w.window_id, r.* FROM w JOIN detector_readings r
      ON r.detector_id = w.detector_id AND r.time >= w.s AND r.time <= w.e),
s AS (SELECT window_id, count(*) AS records,
             CAST(sum(CAST(flow AS DECIMAL(38,10))) AS DOUBLE) / count(flow) AS avg_flow,
             max(flow) AS max_flow, min(flow) AS min_flow FROM m GROUP BY 1)
SELECT w.window_id, w.detector_id, coalesce(s.records, 0) AS records, s.avg_flow, s.max_flow, s.min_flow
FROM report_windows w LEFT JOIN s ON s.window_id = w.window_id
