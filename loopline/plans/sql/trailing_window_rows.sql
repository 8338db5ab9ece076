SELECT r.* FROM detector_readings r,
  (SELECT max(epoch_us(time)) AS hi FROM detector_readings) a
WHERE epoch_us(r.time) BETWEEN a.hi - 14400000000 AND a.hi
