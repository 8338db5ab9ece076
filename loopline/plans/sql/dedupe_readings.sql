SELECT DISTINCT time, detector_id, nVehContrib, flow, occupancy, speed, length, nVehEntered
FROM detector_readings
