SELECT detector_id, time, flow, speed, occupancy FROM detector_readings
QUALIFY row_number() OVER (PARTITION BY detector_id
    ORDER BY time DESC, flow DESC NULLS LAST, speed DESC NULLS LAST, occupancy DESC NULLS LAST) = 1
