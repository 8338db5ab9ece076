SELECT count(DISTINCT time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000)) AS distinct_buckets, count(DISTINCT detector_id) AS distinct_detectors,
       count(DISTINCT time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000)) * count(DISTINCT detector_id) AS aggregated_count
FROM detector_readings
